-- Every day from the first clean order to the last.
SELECT fecha FROM calendar
