"""Reference SQL of the report and data-quality jobs, for checking them with DuckDB.

They read the input tables directly.  Parameters are the defaults.
"""


def _money(expr: str) -> str:
    return f"CAST(ROUND({expr}, 2) AS DECIMAL(18, 2))"


DAILY_BRANCH_SALES_SQL = f"""
SELECT Plataforma, Sucursal, CAST(Fecha AS DATE) AS FechaOper, COUNT(*) AS Pedidos,
       {_money('SUM(PagoSucursal)')} AS Importe,
       COUNT(*) FILTER (WHERE PagoSucursal < 0) AS Devoluciones
FROM platform_orders WHERE Fecha IS NOT NULL
GROUP BY Plataforma, Sucursal, FechaOper
"""
BANK_CLASSIFICATION_SUMMARY_SQL = """
SELECT CLASIFICACION, strftime(Fecha, '%Y-%m') AS Mes, COUNT(*) AS Movimientos,
       CAST(SUM(Total) AS DECIMAL(18, 4)) AS Total,
       COUNT(*) FILTER (WHERE Total = 0) AS Ceros,
       COUNT(*) FILTER (WHERE Total IS NULL) AS Nulos,
       COUNT(*) FILTER (WHERE Total < 0) AS Negativos
FROM bank_movements GROUP BY CLASIFICACION, Mes
"""
BRANCH_NAME_CONFLICTS_SQL = """
WITH active AS (SELECT * FROM branch_catalog WHERE Estatus = '1'),
names AS (SELECT DISTINCT Sucursal AS n FROM platform_orders WHERE Sucursal IS NOT NULL),
counted AS (
    SELECT n AS SucursalOrigen,
           (SELECT COUNT(*) FROM active a WHERE a.Sucursal = n) AS PorNombre,
           (SELECT COUNT(*) FROM active a WHERE a.Uber = n) AS PorAlias,
           (SELECT list_sort(list_distinct(list(a.IdSuc))) FROM active a
             WHERE a.Sucursal = n OR a.Uber = n) AS IdSucs
    FROM names
)
SELECT * FROM counted WHERE PorNombre > 1 OR PorAlias > 1
"""
BANK_DUPLICATE_MOVEMENTS_SQL = """
SELECT Id, COUNT(*) AS Filas, MAX(Total) AS Total FROM bank_movements
GROUP BY Id HAVING COUNT(*) > 1
"""
REPEATED_ORDERS_SQL = """
SELECT IdPedido, COUNT(*) AS Filas, MAX(Sucursal) AS Sucursal, MAX(Fecha) AS Fecha,
       MAX(PagoSucursal) AS PagoSucursal
FROM platform_orders GROUP BY IdPedido HAVING COUNT(*) > 1
"""

UNMAPPED_NAME_SUGGESTIONS_SQL = """
WITH active AS (SELECT * FROM branch_catalog WHERE Estatus = '1'),
names AS (SELECT DISTINCT Sucursal AS SucursalOrigen FROM platform_orders
          WHERE Sucursal IS NOT NULL),
unmapped AS (
    SELECT n.SucursalOrigen FROM names n
    WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.Sucursal = n.SucursalOrigen)
      AND NOT EXISTS (SELECT 1 FROM active a WHERE a.Uber = n.SucursalOrigen)
),
texts AS (
    SELECT IdSuc, Sucursal, Sucursal AS t FROM active
    UNION ALL SELECT IdSuc, Sucursal, Uber FROM active WHERE Uber IS NOT NULL
),
norm_names AS (
    SELECT SucursalOrigen,
           trim(regexp_replace(lower(strip_accents(SucursalOrigen)), '\\s+', ' ', 'g')) AS a
    FROM unmapped
),
norm_texts AS (
    SELECT IdSuc, Sucursal, trim(regexp_replace(lower(strip_accents(t)), '\\s+', ' ', 'g')) AS b
    FROM texts
),
scored AS (
    SELECT n.SucursalOrigen, t.IdSuc, t.Sucursal, levenshtein(n.a, t.b) AS d
    FROM norm_names n CROSS JOIN norm_texts t
)
SELECT SucursalOrigen, arg_min(IdSuc, (d, IdSuc)) AS IdSuc,
       arg_min(Sucursal, (d, IdSuc)) AS Sucursal, CAST(MIN(d) AS INTEGER) AS Distancia
FROM scored GROUP BY SucursalOrigen
"""
