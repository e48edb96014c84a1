"""Reference templates for license detection: common short notices and full license texts.

`TEMPLATES` maps each SPDX identifier to its templates. The files in `license_texts` are the canonical texts. The AGPL
and five Creative Commons licenses are derived by applying regex edits to the most similar license, so they are
suitable for matching but are not verbatim copies.
"""

import re
from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Unigrams and bigrams that identify a license by name.
LICENSE_NAME_TERMS = (
    "agpl",
    "apache",
    "bsd",
    "business source",
    "cc",
    "creative commons",
    "eclipse",
    "elastic",
    "general public",
    "gnu",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mozilla",
    "mpl",
    "server side",
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)

_AFFERO_EDITS = {
    "GNU GENERAL PUBLIC LICENSE Version 3, 29 June": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November",
    "GNU General": "GNU Affero General",
    "other kinds of works": r"\g<0>, specifically designed to ensure cooperation with the community in the case of "
    "network server software",
    "the GNU Affero General Public License is intended": "our General Public Licenses are intended",
    "We, the Free Software Foundation, use.*?your programs, too.": "",
    "To protect your rights, we need.*?(?=The precise terms)": "Developers that use our General Public Licenses "
    "protect your rights with two steps: (1) assert copyright on the software, and (2) offer you this License which "
    "gives you legal permission to copy, distribute and/or modify the software. A secondary benefit of defending all "
    "users' freedom is that improvements made in alternate versions of the program, if they receive widespread use, "
    "become available for other developers to incorporate. Many developers of free software are heartened and "
    "encouraged by the resulting cooperation. However, in the case of software used on network servers, this result "
    "may fail to come about. The GNU General Public License permits making a modified version and letting the public "
    "access it on a server without ever releasing its source code to the public. The GNU Affero General Public License "
    "is designed specifically to ensure that, in such cases, the modified source code becomes available to the "
    "community. It requires the operator of a network server to provide the source code of the modified version "
    "running there to the users of that server. Therefore, public use of a modified version, on a publicly accessible "
    "server, gives the public access to the source code of the modified version. An older license, called the Affero "
    "General Public License and published by Affero, was designed to accomplish similar goals. This is a different "
    "license, not a version of the Affero GPL, but Affero has released a new version of the Affero GPL which permits "
    "relicensing under this license. ",
    "13. Use with the.*?(?=14. Revised)": "13. Remote Network Interaction; Use with the GNU General Public License. "
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network (if your version supports "
    "such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the "
    "Corresponding Source from a network server at no charge, through some standard or customary means of facilitating "
    "copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by "
    "version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph. "
    "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with "
    "a work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the "
    "resulting work. The terms of this License will continue to apply to the part which is the covered work, but the "
    "work with which it is combined will remain governed by version 3 of the GNU General Public License. ",
    "If the program does terminal interaction.*?(?=You should also get)": "If your software can interact with users "
    "remotely through a computer network, you should also make sure that it provides a way for users to get its "
    'source. For example, if your program is a web application, its interface could display a "Source" link that leads '
    "users to an archive of the code. There are many ways you could offer source, and different solutions will be "
    "better for different programs; see section 13 for the specific requirements. ",
    "follow the GNU GPL": "follow the GNU AGPL",
    " The GNU Affero General Public License does not permit incorporating.*": "",
}
_REMOVE_SHARE_ALIKE_EDITS = {
    "c. BY-SA Compatible License means.*?this Public License.": "",
    "g. License Elements means.*?and ShareAlike.": "",
    "b. Additional offer from the Licensor.*?You apply.": "",
    r"b\. ShareAlike\. In addition.*?(?=Section 4)": "4. If You Share Adapted Material You produce, the Adapter's "
    "License You apply must not prevent recipients of the Adapted Material from complying with this Public License. ",
    r"including for purposes of Section 3\(b\)": "",
}
_NON_COMMERCIAL_EDITS = {
    "BY-SA": "BY-NC-SA",
    "Attribution(?= and ShareAlike)": "Attribution, NonCommercial,",
    "Share means": "NonCommercial means not primarily intended for or directed towards commercial advantage or "
    "monetary compensation. For purposes of this Public License, the exchange of the Licensed Material for other "
    "material subject to Copyright and Similar Rights by digital file-sharing or similar means is NonCommercial "
    "provided there is no payment of monetary compensation in connection with the exchange. Share means",
    "(in whole or in part|and Share Adapted Material|of the database)(?=[;.] (and b|2|b))": r"\1 for NonCommercial "
    "purposes only",
    "any right to collect such royalties": r"\g<0>, including when the Licensed Material is used other than for "
    "NonCommercial purposes",
}
_NO_DERIVATIVES_EDITS = {
    "b. Adapter's License means.*?this Public License.": "",
    "produce, reproduce, and Share": "produce and reproduce, but not Share,",
    r" \(including in modified form\)": "",
    "4. If You Share Adapted Material You produce.*?this Public License.": "For the avoidance of doubt, You do not "
    "have permission under this Public License to Share Adapted Material.",
    "(?=; b. if You include all)": ", provided You do not Share Adapted Material",
}


def load_license_text(spdx_id: str) -> str:
    """Load the canonical full text of the license identified by `spdx_id`."""
    return (files("mostrador.llm") / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )


def _apply_license_edits(spdx_id: str, *edits: dict[str, str]) -> str:
    """Load a license text, collapse its whitespace and apply the regex replacements in `edits` in order."""
    text = " ".join(load_license_text(spdx_id).split())
    for replacements in edits:
        for pattern, replacement in replacements.items():
            text = re.sub(pattern, replacement, text)
    return text


def _build_gnu_templates(name: str, short_name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name}, version {version}.",
        f"Licensed under the {short_name} v{version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.",
        f"GNU {name}, Version {version}. Everyone is permitted to copy and distribute verbatim copies of this license "
        "document, but changing it is not allowed.",
    )


def _build_creative_commons_templates(short_name: str, name: str) -> tuple[str, ...]:
    edits = (
        {"Attribution-ShareAlike": name},
        {} if "SA" in short_name else _REMOVE_SHARE_ALIKE_EDITS,
        _NON_COMMERCIAL_EDITS if "NC" in short_name else {},
        _NO_DERIVATIVES_EDITS if "ND" in short_name else {},
    )
    return (
        f"Licensed under CC {short_name} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        _apply_license_edits("CC-BY-SA-4.0", *edits),
    )


TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        _MIT,
        f"{_MIT} {_MIT_DISCLAIMER}",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. See the License for the specific language governing "
        "permissions and limitations under the License.",
        "Apache License, Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution.",
        load_license_text("Apache-2.0"),
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD,
        f"{_BSD} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD} {_BSD_ENDORSEMENT}",
        f"{_BSD} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        _ISC,
        f"{_ISC} {_ISC_DISCLAIMER}",
    ),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, Version 1.1.",
        load_license_text("MPL-1.1"),
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        load_license_text("MPL-2.0"),
    ),
    "GPL-1.0": (
        *_build_gnu_templates("General Public License", "GPL", "1"),
        load_license_text("GPL-1.0"),
    ),
    "GPL-2.0": (
        *_build_gnu_templates("General Public License", "GPL", "2"),
        load_license_text("GPL-2.0"),
    ),
    "GPL-3.0": (
        *_build_gnu_templates("General Public License", "GPL", "3"),
        load_license_text("GPL-3.0"),
    ),
    "LGPL-2.0": (
        *_build_gnu_templates("Library General Public License", "LGPL", "2"),
        load_license_text("LGPL-2.0"),
    ),
    "LGPL-2.1": (
        *_build_gnu_templates("Lesser General Public License", "LGPL", "2.1"),
        load_license_text("LGPL-2.1"),
    ),
    # LGPL-3.0 only adds permissions to the GPL, so the two texts are often distributed in one file.
    "LGPL-3.0": (
        *_build_gnu_templates("Lesser General Public License", "LGPL", "3"),
        load_license_text("LGPL-3.0"),
        load_license_text("LGPL-3.0") + load_license_text("GPL-3.0"),
    ),
    "AGPL-3.0": (
        *_build_gnu_templates("Affero General Public License", "AGPL", "3"),
        _apply_license_edits("GPL-3.0", _AFFERO_EDITS),
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        load_license_text("CC0-1.0"),
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        load_license_text("Unlicense"),
    ),
    "EPL-2.0": ("Licensed under the Eclipse Public License, Version 2.0.",),
    "BUSL-1.1": ("Licensed under the Business Source License 1.1.",),
    "Elastic-2.0": ("Licensed under the Elastic License 2.0.",),
    "SSPL-1.0": ("Licensed under the Server Side Public License, Version 1.",),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}
