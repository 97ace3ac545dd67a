"""Reference SQL (DuckDB) of the follow-up jobs that plain SQL can state."""

BRANCH_REPORT_GAPS_SQL = """
WITH active AS (SELECT Sucursal, Uber, IdSuc FROM branch_catalog WHERE Estatus = '1'),
seen AS (SELECT DISTINCT Sucursal, CAST(Fecha AS DATE) AS dia FROM platform_orders WHERE Fecha IS NOT NULL),
known AS (
    SELECT DISTINCT s.Sucursal, coalesce(n.IdSuc, a.IdSuc) AS IdSuc
    FROM (SELECT DISTINCT Sucursal FROM seen) s
    LEFT JOIN active n ON n.Sucursal = s.Sucursal
    LEFT JOIN active a ON a.Uber = s.Sucursal
),
reported AS (SELECT DISTINCT k.IdSuc, s.dia FROM seen s JOIN known k USING (Sucursal) WHERE k.IdSuc IS NOT NULL),
examined AS (
    SELECT IdSuc, unnest(generate_series(min(dia), (SELECT max(dia) FROM seen), INTERVAL 1 DAY))::DATE AS dia
    FROM reported GROUP BY IdSuc
),
silent AS (
    SELECT e.IdSuc, e.dia, e.dia - CAST(row_number() OVER (PARTITION BY e.IdSuc ORDER BY e.dia) AS INTEGER) AS run
    FROM examined e ANTI JOIN reported r ON e.IdSuc = r.IdSuc AND e.dia = r.dia
)
SELECT IdSuc, min(dia) AS Desde, max(dia) AS Hasta, CAST(count(*) AS INTEGER) AS Dias,
       max(dia) = (SELECT max(dia) FROM seen) AS Abierta
FROM silent GROUP BY IdSuc, run
"""
