"""Reference SQL of the payments jobs, for checking them with DuckDB."""

# Python's white space (str.isspace) plus the separators U+001C to U+001F,
# written out for RE2.
_WS = r"[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"^[\t\n\x0B\f\r ]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])[\t\n\x0B\f\r ]*$"
_NA = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

CLEAN_DESCRIPTION = f"lower(regexp_replace(Descripcion, '^{_WS}+|{_WS}+$', '', 'g'))"
IS_NUMBER = f"regexp_matches(Monto, '{_NUM}')"
CLEAN_AMOUNT = (
    f"COALESCE(CASE WHEN {IS_NUMBER} THEN TRY_CAST(trim(Monto, ' \t\n\r\x0b\x0c') AS DOUBLE) END, 0.0)"
)

CATALOG_CTE = f"""catalog AS (
    SELECT Id, CASE WHEN Categoria IN ({_NA}) THEN NULL ELSE Categoria END AS Categoria
    FROM category_catalog
)"""

REPORT_CTE = f"""{CATALOG_CTE},
report AS (
    SELECT p.Id, {CLEAN_DESCRIPTION.replace('Descripcion', 'p.Descripcion')} AS Descripcion,
           {CLEAN_AMOUNT.replace('Monto', 'p.Monto')} AS Monto, c.Categoria,
           {CLEAN_AMOUNT.replace('Monto', 'p.Monto')} * 0.16 AS MontoIva
    FROM payment_rows p LEFT JOIN catalog c ON p.Id IS NOT DISTINCT FROM c.Id
)"""

PAYMENTS_REPORT_SQL = f"WITH {REPORT_CTE} SELECT * FROM report"

PREVIEW_PAYMENTS_SQL = """
SELECT archivo, fila, Id, Descripcion, Monto FROM payment_rows ORDER BY archivo, fila LIMIT 5
"""

PAYMENTS_QUARANTINE_SQL = f"""
WITH ids AS (SELECT DISTINCT Id FROM category_catalog WHERE Id IS NOT NULL),
r AS (SELECT p.*, p.Id IN (SELECT Id FROM ids) AS known FROM payment_rows p)
SELECT archivo, fila, Id, Monto, 'MONTO_NULO' AS Motivo FROM r WHERE Monto IS NULL
UNION ALL
SELECT archivo, fila, Id, Monto, 'MONTO_INVALIDO' FROM r
WHERE Monto IS NOT NULL AND NOT {IS_NUMBER}
UNION ALL
SELECT archivo, fila, Id, Monto, 'ID_NULO' FROM r WHERE Id IS NULL
UNION ALL
SELECT archivo, fila, Id, Monto, 'SIN_CATEGORIA' FROM r WHERE Id IS NOT NULL AND NOT known
"""

CATEGORY_TAX_SUMMARY_SQL = f"""
WITH {REPORT_CTE}
SELECT Categoria, COUNT(*) AS Pagos, SUM(Monto) AS Monto, SUM(MontoIva) AS MontoIva,
       COUNT(*) FILTER (WHERE Monto = 0.0) AS Ceros
FROM report GROUP BY Categoria
"""

PAYMENTS_BY_WORKBOOK_SQL = f"""
SELECT archivo, COUNT(*) AS Filas, COUNT(DISTINCT fila) AS FilasDistintas,
       SUM({CLEAN_AMOUNT}) AS Monto, COUNT(*) FILTER (WHERE Monto IS NULL) AS Nulos,
       COUNT(*) FILTER (WHERE Monto IS NOT NULL AND NOT {IS_NUMBER}) AS Invalidos
FROM payment_rows GROUP BY archivo
"""

DESCRIPTION_VARIANTS_SQL = f"""
SELECT {CLEAN_DESCRIPTION} AS Descripcion, COUNT(DISTINCT Descripcion) AS Variantes,
       COUNT(*) AS Filas
FROM payment_rows WHERE Descripcion IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT Descripcion) >= 2
"""

CATALOG_COVERAGE_BY_WORKBOOK_SQL = f"""
WITH {CATALOG_CTE},
covered AS (SELECT DISTINCT Id FROM catalog WHERE Categoria IS NOT NULL)
SELECT archivo, COUNT(*) AS Filas,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM covered c
                                      WHERE c.Id IS NOT DISTINCT FROM p.Id)) AS ConCategoria,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM covered c
                                           WHERE c.Id IS NOT DISTINCT FROM p.Id)) AS DOUBLE)
           / COUNT(*) AS Cobertura
FROM payment_rows p GROUP BY archivo
"""

CATALOG_KEY_CONFLICTS_SQL = """
SELECT Id, COUNT(*) AS Filas, list_sort(list_distinct(list(Categoria))) AS Categorias
FROM category_catalog GROUP BY Id HAVING COUNT(*) > 1
"""
