-- Monthly sales per channel against the month and the year before.
WITH months AS (
    SELECT canal_venta, anio, mes, anio * 12 + mes AS serial, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas,
           count(DISTINCT order_id) AS orders
    FROM sales
    GROUP BY ALL
)
SELECT this.canal_venta, this.anio, this.mes, this.ventas, this.ventas / this.orders AS ticket_promedio,
       (this.ventas - month_ago.ventas) / nullif(month_ago.ventas, 0) AS growth_month,
       (this.ventas - year_ago.ventas) / nullif(year_ago.ventas, 0) AS growth_year
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.canal_venta IS NOT DISTINCT FROM this.canal_venta AND month_ago.serial = this.serial - 1
LEFT JOIN months AS year_ago
    ON year_ago.canal_venta IS NOT DISTINCT FROM this.canal_venta AND year_ago.serial = this.serial - 12
