"""Independent SQL statements of what the jobs in ``queries`` return.

Each statement is plain SQL for DuckDB over the landed tables registered as
views under their own names (``mutation_lines``, ``mutation_lines_legacy``,
``mutation_lines_update``, ``rule_sets``). They restate the definitions
literally (for example the fact by grouping every dwelling line per sale,
where the Spark job uses a cheaper equivalent plan), so the tests can compare
each job's rows with a second, independent computation.

Jobs whose output is not fixed (file sizes, approximations) have no entry.
"""

from __future__ import annotations

from salegrain.sources.landed import RAW_COLUMNS

_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_DATE = "'[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}'"


def _dec(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_DECIMAL}) THEN TRY_CAST({col} AS DOUBLE) END"


def _int(col: str) -> str:
    return f"TRY_CAST(round({_dec(col)}) AS INTEGER)"


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_DATE}) "
            f"THEN CAST(try_strptime(replace({col}, '/', '-'), '%Y-%m-%d') AS DATE) END")


RAW_COLUMN_LIST = ", ".join(RAW_COLUMNS)

RAW_LINES_SQL = f"""
SELECT {RAW_COLUMN_LIST}
FROM (SELECT * FROM mutation_lines UNION ALL BY NAME SELECT * FROM mutation_lines_legacy)
"""


def staged_from(raw: str) -> str:
    """Staged lines over a relation of raw lines."""
    price = _dec("replace(valeur_fonciere, ',', '.')")
    return f"""
SELECT id_mutation, {_date('date_mutation')} AS date_mutation, nature_mutation,
       {price} AS valeur_fonciere,
       code_commune, nom_commune, code_departement, code_postal,
       ancien_code_commune, ancien_nom_commune, type_local,
       {_dec('surface_reelle_bati')} AS surface_reelle_bati,
       {_int('nombre_pieces_principales')} AS nombre_pieces,
       {_dec('surface_terrain')} AS surface_terrain,
       {_int('nombre_lots')} AS nombre_lots,
       {_dec('longitude')} AS longitude, {_dec('latitude')} AS latitude
FROM {raw} WHERE id_mutation IS NOT NULL
"""


def grouped_from(staged: str, surface_min: str = "9") -> str:
    """Dwelling lines grouped per sale, as the definition states it."""
    return f"""
SELECT id_mutation, count(*) AS nb_locaux_batis, min(date_mutation) AS date_mutation,
       min(nature_mutation) AS nature_mutation, max(valeur_fonciere) AS valeur_fonciere,
       min(type_local) AS type_local, sum(surface_reelle_bati) AS surface_bati,
       max(nombre_pieces) AS nombre_pieces,
       sum(coalesce(surface_terrain, 0)) AS surface_terrain,
       min(code_commune) AS code_commune, min(nom_commune) AS nom_commune,
       min(code_departement) AS code_departement,
       avg(longitude) AS longitude, avg(latitude) AS latitude
FROM {staged}
WHERE type_local IN ('Maison', 'Appartement') AND surface_reelle_bati > {surface_min}
GROUP BY id_mutation
"""


def fact_from(grouped: str, lo: str = "300", hi: str = "20000") -> str:
    return f"""
SELECT md5(id_mutation) AS mutation_key, id_mutation, date_mutation,
       date_mutation AS date_key, code_commune AS commune_key, type_local AS type_bien_key,
       valeur_fonciere, surface_bati, surface_terrain, nombre_pieces,
       valeur_fonciere / nullif(surface_bati, 0) AS prix_m2, longitude, latitude
FROM {grouped}
WHERE nb_locaux_batis = 1 AND nature_mutation = 'Vente' AND valeur_fonciere > 0
  AND valeur_fonciere / nullif(surface_bati, 0) BETWEEN {lo} AND {hi}
"""


DIM_COMMUNE_FROM_STAGED = """
SELECT code_commune AS commune_key, code_commune, min(nom_commune) AS nom_commune,
       min(code_departement) AS code_departement,
       min(date_mutation) AS premiere_mutation, max(date_mutation) AS derniere_mutation,
       count(*) AS nb_lignes_source,
       count(DISTINCT nullif(ancien_code_commune, '')) AS nb_anciennes_communes,
       count(DISTINCT nullif(ancien_code_commune, '')) > 0 AS issue_de_fusion
FROM staged WHERE code_commune IS NOT NULL GROUP BY code_commune
"""

DIM_DATE_FROM_FACT = """
SELECT d AS date_key, d AS date, year(d)::BIGINT AS annee, quarter(d)::BIGINT AS trimestre,
       month(d)::BIGINT AS mois, strftime(d, '%B') AS nom_mois,
       day(d)::BIGINT AS jour_du_mois, dayofweek(d)::BIGINT AS jour_semaine,
       dayofweek(d) IN (0, 6) AS est_week_end,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS annee_mois,
       printf('%d-T%d', year(d), quarter(d)) AS annee_trimestre
FROM (SELECT CAST(unnest(generate_series(debut, fin, INTERVAL 1 DAY)) AS DATE) AS d
      FROM calendar_bounds WHERE debut IS NOT NULL)
"""

CALENDAR_BOUNDS_FROM_FACT = """
SELECT CAST(date_trunc('year', min(date_key)) AS DATE) AS debut,
       CAST(date_trunc('year', max(date_key)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS fin
FROM fact
"""

DIM_TYPE_FROM_FACT = """
SELECT type_bien_key, type_bien_key AS libelle,
       CAST(CASE type_bien_key WHEN 'Maison' THEN 1 WHEN 'Appartement' THEN 2 ELSE 99 END
            AS INTEGER) AS ordre_affichage
FROM (SELECT DISTINCT type_bien_key FROM fact WHERE type_bien_key IS NOT NULL)
"""

# The common relations every statement below may use.
STAR_CTES = f"""
WITH raw AS ({RAW_LINES_SQL}),
staged AS ({staged_from('raw')}),
grouped AS ({grouped_from('staged')}),
fact AS ({fact_from('grouped')}),
calendar_bounds AS ({CALENDAR_BOUNDS_FROM_FACT}),
dim_date AS ({DIM_DATE_FROM_FACT}),
dim_commune AS ({DIM_COMMUNE_FROM_STAGED}),
dim_type_bien AS ({DIM_TYPE_FROM_FACT}),
dated AS (SELECT *, year(date_key)::BIGINT AS annee FROM fact WHERE date_key IS NOT NULL),
retained AS (SELECT * FROM staged WHERE id_mutation IN (SELECT id_mutation FROM fact)),
totals AS (
  SELECT (SELECT CAST(sum(CAST(valeur_fonciere AS DECIMAL(28,6))) AS DOUBLE) FROM retained)
           AS naive_total,
         (SELECT CAST(sum(CAST(valeur_fonciere AS DECIMAL(28,6))) AS DOUBLE) FROM fact)
           AS correct_total)
"""


def _q(body: str) -> str:
    return STAR_CTES + body


FACT_COLUMNS = ("mutation_key, id_mutation, date_mutation, date_key, commune_key, type_bien_key, "
                "valeur_fonciere, surface_bati, surface_terrain, nombre_pieces, prix_m2, "
                "longitude, latitude")

READ_RAW_LINES_SQL = _q("SELECT * FROM raw")
STAGE_LINES_SQL = _q("SELECT * FROM staged")
FILTER_DWELLINGS_SQL = _q("""
SELECT * FROM staged WHERE type_local IN ('Maison', 'Appartement') AND surface_reelle_bati > 9""")
COLLAPSE_TO_SALE_SQL = _q("SELECT * FROM grouped")
FILTER_ELIGIBLE_SALES_SQL = _q("""
SELECT * FROM grouped
WHERE nb_locaux_batis = 1 AND nature_mutation = 'Vente' AND valeur_fonciere > 0""")
UNIT_PRICE_SQL = _q("""
SELECT id_mutation, valeur_fonciere, surface_bati, valeur_fonciere / nullif(surface_bati, 0) AS prix_m2
FROM grouped WHERE nb_locaux_batis = 1 AND nature_mutation = 'Vente' AND valeur_fonciere > 0""")
FILTER_UNIT_PRICE_SQL = _q("""
SELECT id_mutation, valeur_fonciere, surface_bati, prix_m2 FROM fact""")
FCT_MUTATION_SQL = _q("SELECT * FROM fact")

RETENTION_FUNNEL_SQL = _q("""
, per_sale AS (
  SELECT s.id_mutation, g.nb_locaux_batis AS n, g.nature_mutation, g.valeur_fonciere,
         g.valeur_fonciere / nullif(g.surface_bati, 0) AS prix_m2
  FROM (SELECT DISTINCT id_mutation FROM staged) s LEFT JOIN grouped g USING (id_mutation))
SELECT stage, count(*) AS transactions FROM (
  SELECT CASE WHEN n IS NULL THEN 'no_dwelling_line'
              WHEN n >= 2 THEN 'several_dwelling_lines'
              WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'not_a_sale'
              WHEN valeur_fonciere IS NULL OR valeur_fonciere <= 0 THEN 'price_missing_or_not_positive'
              WHEN prix_m2 IS NULL OR prix_m2 < 300 THEN 'below_min_price_m2'
              WHEN prix_m2 > 20000 THEN 'above_max_price_m2'
              ELSE 'kept' END AS stage
  FROM per_sale) GROUP BY stage""")

STAGING_REJECTS_SQL = _q("""
, typed AS (
  SELECT * FROM (
    SELECT 'date_mutation' AS column_name, date_mutation AS v, """ + _date("date_mutation") + """ IS NULL AS bad FROM raw WHERE id_mutation IS NOT NULL
    UNION ALL SELECT 'valeur_fonciere', valeur_fonciere, (""" + _dec("replace(valeur_fonciere, ',', '.')") + """) IS NULL FROM raw WHERE id_mutation IS NOT NULL
    UNION ALL SELECT 'surface_reelle_bati', surface_reelle_bati, (""" + _dec("surface_reelle_bati") + """) IS NULL FROM raw WHERE id_mutation IS NOT NULL
    UNION ALL SELECT 'nombre_pieces_principales', nombre_pieces_principales, (""" + _int("nombre_pieces_principales") + """) IS NULL FROM raw WHERE id_mutation IS NOT NULL
    UNION ALL SELECT 'surface_terrain', surface_terrain, (""" + _dec("surface_terrain") + """) IS NULL FROM raw WHERE id_mutation IS NOT NULL
    UNION ALL SELECT 'nombre_lots', nombre_lots, (""" + _int("nombre_lots") + """) IS NULL FROM raw WHERE id_mutation IS NOT NULL
    UNION ALL SELECT 'longitude', longitude, (""" + _dec("longitude") + """) IS NULL FROM raw WHERE id_mutation IS NOT NULL
    UNION ALL SELECT 'latitude', latitude, (""" + _dec("latitude") + """) IS NULL FROM raw WHERE id_mutation IS NOT NULL)
  WHERE v IS NOT NULL AND v <> '' AND bad)
SELECT column_name, count(*) AS rejected_values, count(DISTINCT v) AS distinct_values,
       min(v) AS example
FROM typed GROUP BY column_name""")

STAGING_QUARANTINE_LINES_SQL = _q("""
SELECT id_mutation, source_file, column_name, raw_value FROM (
  SELECT id_mutation, source_file, 'date_mutation' AS column_name, date_mutation AS raw_value,
         """ + _date("date_mutation") + """ IS NULL AS bad FROM raw
  UNION ALL SELECT id_mutation, source_file, 'valeur_fonciere', valeur_fonciere, (""" + _dec("replace(valeur_fonciere, ',', '.')") + """) IS NULL FROM raw
  UNION ALL SELECT id_mutation, source_file, 'surface_reelle_bati', surface_reelle_bati, (""" + _dec("surface_reelle_bati") + """) IS NULL FROM raw
  UNION ALL SELECT id_mutation, source_file, 'nombre_pieces_principales', nombre_pieces_principales, (""" + _int("nombre_pieces_principales") + """) IS NULL FROM raw
  UNION ALL SELECT id_mutation, source_file, 'surface_terrain', surface_terrain, (""" + _dec("surface_terrain") + """) IS NULL FROM raw
  UNION ALL SELECT id_mutation, source_file, 'nombre_lots', nombre_lots, (""" + _int("nombre_lots") + """) IS NULL FROM raw
  UNION ALL SELECT id_mutation, source_file, 'longitude', longitude, (""" + _dec("longitude") + """) IS NULL FROM raw
  UNION ALL SELECT id_mutation, source_file, 'latitude', latitude, (""" + _dec("latitude") + """) IS NULL FROM raw)
WHERE id_mutation IS NOT NULL AND raw_value IS NOT NULL AND raw_value <> '' AND bad""")

COMMUNE_ACTIVITY_SQL = _q("""
SELECT code_commune, nom_commune, code_departement, nb_lignes_source, premiere_mutation,
       derniere_mutation FROM dim_commune""")
COMMUNE_MERGERS_SQL = _q("""
SELECT code_commune, count(DISTINCT ancien_code_commune) AS nb_anciennes_communes
FROM staged WHERE code_commune IS NOT NULL AND ancien_code_commune IS NOT NULL
  AND ancien_code_commune <> '' GROUP BY code_commune""")
DIM_COMMUNE_SQL = _q("SELECT * FROM dim_commune")
CALENDAR_BOUNDS_SQL = _q("SELECT * FROM calendar_bounds")
DIM_DATE_SQL = _q("SELECT * FROM dim_date")
DIM_TYPE_BIEN_SQL = _q("SELECT * FROM dim_type_bien")

STAR_JOIN_SQL = _q("""
SELECT f.mutation_key, f.id_mutation, f.date_key, f.commune_key, f.type_bien_key,
       f.valeur_fonciere, f.surface_bati, f.nombre_pieces, f.prix_m2,
       d.annee, d.trimestre, d.mois, d.annee_mois, d.annee_trimestre,
       c.nom_commune, c.code_departement, c.issue_de_fusion, t.libelle, t.ordre_affichage
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_commune c ON f.commune_key = c.commune_key
LEFT JOIN dim_type_bien t ON f.type_bien_key = t.type_bien_key""")
RETAINED_LINES_SQL = _q("SELECT * FROM retained")
COMPARE_TOTALS_SQL = _q("SELECT naive_total, correct_total FROM totals")
DEDUP_EFFECT_SQL = _q("""
SELECT (SELECT count(*) FROM staged) AS staged_lines, (SELECT count(*) FROM fact) AS sales,
       naive_total, correct_total,
       (naive_total / nullif(correct_total, 0) - 1) * 100 AS overstatement_pct
FROM totals""")
CHECK_DEDUP_EFFECTIVE_SQL = _q("""
SELECT naive_total, correct_total, naive_total - correct_total AS difference
FROM totals WHERE naive_total <= correct_total""")

CHECK_NOT_NULL_FACT_SQL = _q("""
SELECT column_name, mutation_key FROM (
  SELECT 'mutation_key' AS column_name, mutation_key, mutation_key IS NULL AS bad FROM fact
  UNION ALL SELECT 'id_mutation', mutation_key, id_mutation IS NULL FROM fact
  UNION ALL SELECT 'date_key', mutation_key, date_key IS NULL FROM fact
  UNION ALL SELECT 'commune_key', mutation_key, commune_key IS NULL FROM fact
  UNION ALL SELECT 'type_bien_key', mutation_key, type_bien_key IS NULL FROM fact
  UNION ALL SELECT 'valeur_fonciere', mutation_key, valeur_fonciere IS NULL FROM fact
  UNION ALL SELECT 'surface_bati', mutation_key, surface_bati IS NULL FROM fact
  UNION ALL SELECT 'prix_m2', mutation_key, prix_m2 IS NULL FROM fact) WHERE bad""")

CHECK_UNIQUE_KEYS_SQL = _q("""
SELECT * FROM (
  SELECT 'fct_mutation' AS table_name, 'mutation_key' AS column_name, mutation_key AS value,
         count(*) AS occurrences FROM fact WHERE mutation_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'fct_mutation', 'id_mutation', id_mutation, count(*) FROM fact
         WHERE id_mutation IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_commune', 'commune_key', commune_key, count(*) FROM dim_commune
         WHERE commune_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dim_date
         WHERE date_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_type_bien', 'type_bien_key', type_bien_key, count(*) FROM dim_type_bien
         WHERE type_bien_key IS NOT NULL GROUP BY 3) WHERE occurrences > 1""")

CHECK_RELATIONSHIPS_FACT_SQL = _q("""
SELECT 'date_key' AS column_name, mutation_key, CAST(date_key AS VARCHAR) AS value FROM fact
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'commune_key', mutation_key, commune_key FROM fact
WHERE commune_key IS NOT NULL AND commune_key NOT IN (SELECT commune_key FROM dim_commune)
UNION ALL SELECT 'type_bien_key', mutation_key, type_bien_key FROM fact
WHERE type_bien_key IS NOT NULL AND type_bien_key NOT IN (SELECT type_bien_key FROM dim_type_bien)""")

CHECK_ACCEPTED_TYPE_LABELS_SQL = _q("""
SELECT libelle, count(*) AS occurrences FROM dim_type_bien
WHERE libelle IS NOT NULL AND libelle NOT IN ('Maison', 'Appartement') GROUP BY libelle""")

CHECK_UNIT_PRICE_BOUNDS_SQL = _q("""
SELECT mutation_key, id_mutation, prix_m2 FROM fact
WHERE prix_m2 IS NULL OR prix_m2 < 300 OR prix_m2 > 20000""")

QUALITY_REPORT_SQL = _q("""
, results AS (
  SELECT 'not_null' AS test, 'fct_mutation' AS table_name, 'mutation_key' AS column_name,
         count(*) FILTER (WHERE mutation_key IS NULL) AS failures FROM fact
  UNION ALL SELECT 'not_null', 'fct_mutation', 'id_mutation', count(*) FILTER (WHERE id_mutation IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fct_mutation', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fct_mutation', 'commune_key', count(*) FILTER (WHERE commune_key IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fct_mutation', 'type_bien_key', count(*) FILTER (WHERE type_bien_key IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fct_mutation', 'valeur_fonciere', count(*) FILTER (WHERE valeur_fonciere IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fct_mutation', 'surface_bati', count(*) FILTER (WHERE surface_bati IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fct_mutation', 'prix_m2', count(*) FILTER (WHERE prix_m2 IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'dim_commune', 'commune_key', count(*) FILTER (WHERE commune_key IS NULL) FROM dim_commune
  UNION ALL SELECT 'not_null', 'dim_commune', 'nom_commune', count(*) FILTER (WHERE nom_commune IS NULL) FROM dim_commune
  UNION ALL SELECT 'not_null', 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
  UNION ALL SELECT 'not_null', 'dim_date', 'annee', count(*) FILTER (WHERE annee IS NULL) FROM dim_date
  UNION ALL SELECT 'not_null', 'dim_type_bien', 'type_bien_key', count(*) FILTER (WHERE type_bien_key IS NULL) FROM dim_type_bien
  UNION ALL SELECT 'unique', 'fct_mutation', 'mutation_key', (SELECT count(*) FROM (SELECT mutation_key FROM fact WHERE mutation_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'fct_mutation', 'id_mutation', (SELECT count(*) FROM (SELECT id_mutation FROM fact WHERE id_mutation IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'dim_commune', 'commune_key', (SELECT count(*) FROM (SELECT commune_key FROM dim_commune WHERE commune_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'dim_date', 'date_key', (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'dim_type_bien', 'type_bien_key', (SELECT count(*) FROM (SELECT type_bien_key FROM dim_type_bien WHERE type_bien_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'relationships', 'fct_mutation', 'date_key', (SELECT count(*) FROM fact WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date))
  UNION ALL SELECT 'relationships', 'fct_mutation', 'commune_key', (SELECT count(*) FROM fact WHERE commune_key IS NOT NULL AND commune_key NOT IN (SELECT commune_key FROM dim_commune))
  UNION ALL SELECT 'relationships', 'fct_mutation', 'type_bien_key', (SELECT count(*) FROM fact WHERE type_bien_key IS NOT NULL AND type_bien_key NOT IN (SELECT type_bien_key FROM dim_type_bien))
  UNION ALL SELECT 'accepted_values', 'dim_type_bien', 'libelle', (SELECT count(DISTINCT libelle) FROM dim_type_bien WHERE libelle IS NOT NULL AND libelle NOT IN ('Maison', 'Appartement'))
  UNION ALL SELECT 'prix_m2_in_bounds', 'fct_mutation', 'prix_m2', (SELECT count(*) FROM fact WHERE prix_m2 IS NULL OR prix_m2 < 300 OR prix_m2 > 20000)
  UNION ALL SELECT 'valeur_fonciere_not_duplicated', 'fct_mutation', 'valeur_fonciere', (SELECT count(*) FROM totals WHERE naive_total <= correct_total))
SELECT test, table_name, column_name, CAST(sum(failures) AS BIGINT) AS failures,
       sum(failures) = 0 AS passed
FROM results GROUP BY 1, 2, 3""")

PROFILE_VOLUME_SQL = _q("""
SELECT count(*) AS lines, count(DISTINCT id_mutation) AS mutations,
       min(date_mutation) AS first_date, max(date_mutation) AS last_date,
       count(*) / greatest(count(DISTINCT id_mutation), 1) AS lines_per_mutation FROM raw""")
EXPLORE_SOURCES_SQL = PROFILE_VOLUME_SQL
PROFILE_COLUMNS_SQL = """
SELECT column_name, count(DISTINCT table_name) AS in_tables FROM information_schema.columns
WHERE table_name IN ('mutation_lines', 'mutation_lines_legacy') GROUP BY column_name"""
MISSING_COLUMNS_SQL = """
SELECT t.table_name, e.column_name
FROM (VALUES ('id_mutation'), ('date_mutation'), ('nature_mutation'), ('valeur_fonciere'),
             ('code_commune'), ('nom_commune'), ('code_departement'), ('code_postal'),
             ('ancien_code_commune'), ('ancien_nom_commune'), ('type_local'),
             ('surface_reelle_bati'), ('nombre_pieces_principales'), ('surface_terrain'),
             ('nombre_lots'), ('longitude'), ('latitude')) e(column_name),
     (VALUES ('mutation_lines'), ('mutation_lines_legacy')) t(table_name)
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                  WHERE c.table_name = t.table_name AND c.column_name = e.column_name)"""
COUNT_BY_TYPE_SQL = _q("""
SELECT coalesce(type_local, '(non bâti)') AS type_local, count(*) AS nb FROM raw
GROUP BY 1 ORDER BY nb DESC, type_local""")
TOP_NATURES_SQL = _q("""
SELECT nature_mutation, nb, CAST(row_number() OVER (ORDER BY nb DESC, nature_mutation ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT nature_mutation, count(*) AS nb FROM raw GROUP BY 1)
ORDER BY nb DESC, nature_mutation ASC NULLS LAST LIMIT 8""")

MEDIAN_BY_YEAR_TYPE_SQL = _q("""
SELECT annee, type_bien_key, median(prix_m2) AS prix_m2_median, count(*) AS ventes
FROM dated GROUP BY 1, 2 ORDER BY 1, 2""")

TOP_COMMUNES_SQL = _q("""
SELECT nom_commune, prix, nb, CAST(row_number() OVER (ORDER BY prix DESC, nom_commune) AS INTEGER) AS rank
FROM (SELECT c.nom_commune, median(f.prix_m2) AS prix, count(*) AS nb
      FROM fact f JOIN dim_commune c ON f.commune_key = c.commune_key
      GROUP BY c.nom_commune HAVING count(*) >= 50)
ORDER BY prix DESC, nom_commune LIMIT 10""")

MERGED_COMMUNE_COUNT_SQL = _q(
    "SELECT count(*) FILTER (WHERE issue_de_fusion) AS merged_communes FROM dim_commune")

CONTROL_FIGURES_SQL = DEDUP_EFFECT_SQL

BUILD_STAR_SQL = _q("""
SELECT 'fct_mutation' AS table_name, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'dim_commune', (SELECT count(*) FROM dim_commune)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'dim_type_bien', (SELECT count(*) FROM dim_type_bien)""")

MEASURES_BY_COMMUNE_YEAR_SQL = _q("""
SELECT commune_key, annee, count(*) AS sales_count,
       CAST(sum(CAST(valeur_fonciere AS DECIMAL(28,6))) AS DOUBLE) AS transaction_volume,
       median(valeur_fonciere) AS median_price, median(prix_m2) AS median_price_m2,
       median(surface_bati) AS median_surface
FROM dated GROUP BY 1, 2""")
SALES_COUNT_BY_TYPE_SQL = _q(
    "SELECT type_bien_key, count(*) AS sales_count FROM fact GROUP BY 1")
TRANSACTION_VOLUME_BY_YEAR_SQL = _q("""
SELECT annee, count(*) AS sales_count,
       CAST(sum(CAST(valeur_fonciere AS DECIMAL(28,6))) AS DOUBLE) AS transaction_volume
FROM dated GROUP BY 1""")
MEDIAN_PRICE_BY_YEAR_SQL = _q("""
SELECT annee, count(*) AS sales_count, median(valeur_fonciere) AS median_price
FROM dated GROUP BY 1""")
MEDIAN_PRICE_M2_BY_COMMUNE_SQL = _q("""
SELECT commune_key, count(*) AS sales_count, median(prix_m2) AS median_price_m2
FROM fact GROUP BY 1""")
MEDIAN_SURFACE_BY_TYPE_SQL = _q("""
SELECT type_bien_key, count(*) AS sales_count, median(surface_bati) AS median_surface
FROM fact GROUP BY 1""")

_BY_YEAR_TYPE = "(SELECT annee, type_bien_key, median(prix_m2) AS m FROM dated GROUP BY 1, 2)"

MEDIAN_PRICE_M2_PRIOR_YEAR_SQL = _q(f"""
SELECT c.annee, c.type_bien_key, c.m AS median_price_m2, p.m AS prior_median_price_m2
FROM {_BY_YEAR_TYPE} c LEFT JOIN {_BY_YEAR_TYPE} p
  ON p.annee = c.annee - 1 AND p.type_bien_key IS NOT DISTINCT FROM c.type_bien_key""")
YOY_CHANGE_BY_TYPE_SQL = _q(f"""
SELECT c.annee, c.type_bien_key, c.m AS median_price_m2, p.m AS prior_median_price_m2,
       (c.m - p.m) / nullif(p.m, 0) AS yoy_change
FROM {_BY_YEAR_TYPE} c LEFT JOIN {_BY_YEAR_TYPE} p
  ON p.annee = c.annee - 1 AND p.type_bien_key IS NOT DISTINCT FROM c.type_bien_key""")
INDEX_BASE_100_BY_YEAR_SQL = _q("""
SELECT annee, m AS median_price_m2,
       100.0 * (m / nullif((SELECT median(prix_m2) FROM dated WHERE annee = 2020), 0)) AS index_100
FROM (SELECT annee, median(prix_m2) AS m FROM dated GROUP BY 1)""")
HOUSE_SHARE_BY_YEAR_SQL = _q("""
SELECT annee, count(*) AS sales_count, count(*) FILTER (WHERE type_bien_key = 'Maison') AS house_sales,
       CAST(nullif(count(*) FILTER (WHERE type_bien_key = 'Maison'), 0) AS DOUBLE) / count(*) AS house_share
FROM dated GROUP BY 1""")
GAP_TO_DEPARTMENT_BY_YEAR_SQL = _q("""
SELECT c.commune_key, c.annee, c.m AS median_price_m2, b.m AS benchmark_median,
       (c.m - b.m) / nullif(b.m, 0) AS gap
FROM (SELECT commune_key, annee, median(prix_m2) AS m FROM dated GROUP BY 1, 2) c
JOIN (SELECT annee, median(prix_m2) AS m FROM dated GROUP BY 1) b USING (annee)""")
RELIABLE_MEDIAN_BY_COMMUNE_SQL = _q("""
SELECT commune_key, count(*) AS sales_count,
       CASE WHEN count(*) >= 30 THEN median(prix_m2) END AS reliable_median
FROM fact GROUP BY 1""")
OVERVIEW_KPIS_SQL = _q("""
SELECT sales_count, median_price_m2, prior_median_price_m2,
       (median_price_m2 - prior_median_price_m2) / nullif(prior_median_price_m2, 0) AS yoy_change
FROM (SELECT (SELECT count(*) FROM dated WHERE annee = 2024) AS sales_count,
             (SELECT median(prix_m2) FROM dated WHERE annee = 2024) AS median_price_m2,
             (SELECT median(prix_m2) FROM dated WHERE annee = 2023) AS prior_median_price_m2)""")
INDEX_BY_TYPE_SQL = _q("""
SELECT c.annee, c.type_bien_key,
       CAST(CASE c.type_bien_key WHEN 'Maison' THEN 1 WHEN 'Appartement' THEN 2 ELSE 99 END AS INTEGER)
         AS ordre_affichage,
       c.m AS median_price_m2, 100.0 * (c.m / nullif(b.m, 0)) AS index_100
FROM (SELECT annee, type_bien_key, median(prix_m2) AS m FROM dated GROUP BY 1, 2) c
LEFT JOIN (SELECT type_bien_key, median(prix_m2) AS m FROM dated WHERE annee = 2020 GROUP BY 1) b
  ON b.type_bien_key IS NOT DISTINCT FROM c.type_bien_key
ORDER BY c.annee, ordre_affichage, c.type_bien_key""")
SALES_BY_MONTH_SQL = _q("""
SELECT m.annee_mois, m.annee, m.mois, coalesce(s.n, 0) AS sales_count
FROM (SELECT annee_mois, min(annee) AS annee, min(mois) AS mois FROM dim_date GROUP BY 1) m
LEFT JOIN (SELECT CAST(year(date_key) * 100 + month(date_key) AS INTEGER) AS annee_mois, count(*) AS n
           FROM dated GROUP BY 1) s USING (annee_mois)
ORDER BY m.annee_mois""")
SALES_BY_YEAR_SQL = _q("""
SELECT y.annee, coalesce(s.n, 0) AS sales_count
FROM (SELECT DISTINCT annee FROM dim_date) y
LEFT JOIN (SELECT annee, count(*) AS n FROM dated GROUP BY 1) s USING (annee)
ORDER BY y.annee""")
COMMUNE_GAP_MAP_SQL = _q("""
SELECT commune_key, sales_count, reliable_median, b AS benchmark_median,
       (reliable_median - b) / nullif(b, 0) AS gap
FROM (SELECT commune_key, count(*) AS sales_count,
             CASE WHEN count(*) >= 30 THEN median(prix_m2) END AS reliable_median
      FROM fact WHERE commune_key IS NOT NULL GROUP BY 1),
     (SELECT median(prix_m2) AS b FROM fact)""")
COMMUNE_EXTREMES_SQL = _q("""
, rel AS (SELECT commune_key, count(*) AS sales_count, median(prix_m2) AS reliable_median
          FROM fact WHERE commune_key IS NOT NULL GROUP BY 1 HAVING count(*) >= 30)
SELECT * FROM (
  SELECT 'dearest' AS side,
         CAST(row_number() OVER (ORDER BY reliable_median DESC, commune_key) AS INTEGER) AS rank,
         commune_key, reliable_median, sales_count FROM rel
  UNION ALL
  SELECT 'cheapest', CAST(row_number() OVER (ORDER BY reliable_median ASC, commune_key) AS INTEGER),
         commune_key, reliable_median, sales_count FROM rel) WHERE rank <= 10""")
PRICE_BY_TYPE_ROOMS_SQL = _q("""
SELECT nombre_pieces, type_bien_key, count(*) AS sales_count, median(prix_m2) AS median_price_m2
FROM fact GROUP BY 1, 2""")
SURFACE_DISTRIBUTION_SQL = _q("""
SELECT CAST(floor(surface_bati / 20) * 20 AS DOUBLE) AS band_start, count(*) AS sales_count
FROM fact GROUP BY 1 ORDER BY 1""")
HOUSE_SHARE_BY_COMMUNE_SQL = _q("""
SELECT commune_key, count(*) AS sales_count, count(*) FILTER (WHERE type_bien_key = 'Maison') AS house_sales,
       CAST(nullif(count(*) FILTER (WHERE type_bien_key = 'Maison'), 0) AS DOUBLE) / count(*) AS house_share
FROM fact GROUP BY 1""")
COMMUNE_YOY_CHANGE_SQL = _q("""
, cy AS (SELECT commune_key, annee, count(*) AS n, median(prix_m2) AS m FROM dated GROUP BY 1, 2)
SELECT c.commune_key, c.annee, c.n AS sales_count, c.m AS median_price_m2,
       coalesce(p.n, 0) AS prior_sales_count, p.m AS prior_median_price_m2,
       CASE WHEN c.n >= 30 AND coalesce(p.n, 0) >= 30 THEN (c.m - p.m) / nullif(p.m, 0) END AS yoy_change
FROM cy c LEFT JOIN cy p
  ON p.commune_key IS NOT DISTINCT FROM c.commune_key AND p.annee = c.annee - 1""")
COMMUNE_INDEX_BY_YEAR_SQL = _q("""
, cy AS (SELECT commune_key, annee, count(*) AS n, median(prix_m2) AS m FROM dated GROUP BY 1, 2)
SELECT c.commune_key, c.annee, c.n AS sales_count, c.m AS median_price_m2,
       coalesce(b.n, 0) AS base_sales_count, b.m AS base_median_price_m2,
       CASE WHEN c.n >= 30 AND coalesce(b.n, 0) >= 30 THEN 100.0 * (c.m / nullif(b.m, 0)) END AS index_100
FROM cy c LEFT JOIN cy b
  ON b.commune_key IS NOT DISTINCT FROM c.commune_key AND b.annee = 2020""")

PRIOR_YEAR_BY_MONTH_SQL = _q("""
, mm AS (SELECT CAST(year(date_key) * 100 + month(date_key) AS INTEGER) AS annee_mois,
                count(*) AS n, median(prix_m2) AS m FROM dated GROUP BY 1)
SELECT d.annee_mois, coalesce(c.n, 0) AS sales_count, c.m AS median_price_m2,
       p.m AS prior_median_price_m2, (c.m - p.m) / nullif(p.m, 0) AS yoy_change
FROM (SELECT DISTINCT annee_mois FROM dim_date) d
LEFT JOIN mm c ON c.annee_mois = d.annee_mois
LEFT JOIN mm p ON p.annee_mois = d.annee_mois - 100
ORDER BY d.annee_mois""")
QUARTERLY_MEDIAN_PRICE_M2_SQL = _q("""
SELECT printf('%d-T%d', year(date_key), quarter(date_key)) AS annee_trimestre, type_bien_key,
       count(*) AS sales_count, median(prix_m2) AS median_price_m2
FROM dated GROUP BY 1, 2""")
GAP_TO_OWN_DEPARTMENT_SQL = _q("""
, located AS (SELECT f.*, c.code_departement FROM fact f JOIN dim_commune c ON f.commune_key = c.commune_key)
SELECT x.commune_key, x.code_departement, x.n AS sales_count, x.m AS median_price_m2,
       d.m AS department_median, (x.m - d.m) / nullif(d.m, 0) AS gap
FROM (SELECT commune_key, code_departement, count(*) AS n, median(prix_m2) AS m FROM located GROUP BY 1, 2) x
LEFT JOIN (SELECT code_departement, median(prix_m2) AS m FROM located GROUP BY 1) d
  ON d.code_departement IS NOT DISTINCT FROM x.code_departement""")
OFF_PLAN_SHARE_SQL = _q("""
, per_sale AS (
  SELECT id_mutation, max(valeur_fonciere) AS price,
         count(*) FILTER (WHERE nature_mutation = 'Vente en l''état futur d''achèvement') > 0 AS off_plan
  FROM staged GROUP BY 1)
SELECT count(*) AS sales,
       CAST(sum(CAST(price AS DECIMAL(28,6))) AS DOUBLE) AS volume,
       count(*) FILTER (WHERE off_plan) AS off_plan_sales,
       coalesce(CAST(sum(CAST(price AS DECIMAL(28,6))) FILTER (WHERE off_plan) AS DOUBLE), 0) AS off_plan_volume,
       CAST(count(*) FILTER (WHERE off_plan) AS DOUBLE) / nullif(count(*), 0) AS off_plan_sales_share,
       coalesce(CAST(sum(CAST(price AS DECIMAL(28,6))) FILTER (WHERE off_plan) AS DOUBLE), 0)
         / nullif(CAST(sum(CAST(price AS DECIMAL(28,6))) AS DOUBLE), 0) AS off_plan_volume_share
FROM per_sale WHERE price > 0""")

SALES_BY_DEPARTMENT_YEAR_SQL = _q("""
SELECT c.code_departement, d.annee, count(*) AS sales_count,
       CAST(sum(CAST(d.valeur_fonciere AS DECIMAL(28,6))) AS DOUBLE) AS transaction_volume,
       median(d.prix_m2) AS median_price_m2
FROM dated d LEFT JOIN dim_commune c ON d.commune_key = c.commune_key
GROUP BY 1, 2""")

RETENTION_FUNNEL_BY_RULE_SET_SQL = _q("""
, ids AS (SELECT DISTINCT id_mutation FROM staged),
per_rule AS (
  SELECT r.rule_set, r.prix_m2_min, r.prix_m2_max, i.id_mutation,
         (SELECT count(*) FROM staged s WHERE s.id_mutation = i.id_mutation
            AND s.type_local IN ('Maison', 'Appartement') AND s.surface_reelle_bati > r.surface_bati_min) AS n,
         (SELECT count(*) FROM staged s WHERE s.id_mutation = i.id_mutation
            AND s.type_local IN ('Maison', 'Appartement') AND s.surface_reelle_bati > r.surface_bati_min
            AND s.nature_mutation = 'Vente') AS n_sale,
         (SELECT count(*) FROM staged s WHERE s.id_mutation = i.id_mutation
            AND s.type_local IN ('Maison', 'Appartement') AND s.surface_reelle_bati > r.surface_bati_min
            AND s.valeur_fonciere > 0) AS n_priced,
         (SELECT max(s.valeur_fonciere / nullif(s.surface_reelle_bati, 0)) FROM staged s
            WHERE s.id_mutation = i.id_mutation AND s.type_local IN ('Maison', 'Appartement')
            AND s.surface_reelle_bati > r.surface_bati_min) AS prix_m2
  FROM rule_sets r, ids i)
SELECT rule_set, stage, count(*) AS transactions FROM (
  SELECT rule_set, CASE WHEN n = 0 THEN 'no_dwelling_line' WHEN n >= 2 THEN 'several_dwelling_lines'
              WHEN n_sale = 0 THEN 'not_a_sale' WHEN n_priced = 0 THEN 'price_missing_or_not_positive'
              WHEN prix_m2 IS NULL OR prix_m2 < prix_m2_min THEN 'below_min_price_m2'
              WHEN prix_m2 > prix_m2_max THEN 'above_max_price_m2' ELSE 'kept' END AS stage
  FROM per_rule) GROUP BY 1, 2""")

_RULES_FACT = """
, rule_staged AS (
  SELECT r.rule_set, r.surface_bati_min, r.prix_m2_min, r.prix_m2_max, s.*
  FROM rule_sets r, staged s
  WHERE s.type_local IN ('Maison', 'Appartement') AND s.surface_reelle_bati > r.surface_bati_min),
rule_grouped AS (
  SELECT rule_set, min(prix_m2_min) AS lo, min(prix_m2_max) AS hi, id_mutation,
         count(*) AS nb, min(date_mutation) AS date_mutation, min(nature_mutation) AS nature_mutation,
         max(valeur_fonciere) AS valeur_fonciere, min(type_local) AS type_local,
         sum(surface_reelle_bati) AS surface_bati, max(nombre_pieces) AS nombre_pieces,
         sum(coalesce(surface_terrain, 0)) AS surface_terrain, min(code_commune) AS code_commune,
         avg(longitude) AS longitude, avg(latitude) AS latitude
  FROM rule_staged GROUP BY rule_set, id_mutation),
rule_facts AS (
  SELECT rule_set, md5(id_mutation) AS mutation_key, id_mutation, date_mutation,
         date_mutation AS date_key, code_commune AS commune_key, type_local AS type_bien_key,
         valeur_fonciere, surface_bati, surface_terrain, nombre_pieces,
         valeur_fonciere / nullif(surface_bati, 0) AS prix_m2, longitude, latitude
  FROM rule_grouped
  WHERE nb = 1 AND nature_mutation = 'Vente' AND valeur_fonciere > 0
    AND valeur_fonciere / nullif(surface_bati, 0) BETWEEN lo AND hi)
"""
BUILD_WITH_RULES_SQL = _q(_RULES_FACT + "SELECT * FROM rule_facts")
MEDIAN_BY_YEAR_TYPE_ALL_RULES_SQL = _q(_RULES_FACT + """
SELECT rule_set, year(date_key)::BIGINT AS annee, type_bien_key, median(prix_m2) AS prix_m2_median,
       count(*) AS ventes
FROM rule_facts WHERE date_key IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3""")

DASHBOARD_CUBE_SQL = STAR_CTES.rstrip() + """,
sales AS (
  SELECT f.*, year(date_key)::BIGINT AS annee, code_departement
  FROM fact f LEFT JOIN dim_commune USING (commune_key)),
territories AS (
  SELECT *, 'all' AS territory_level, NULL::VARCHAR AS territory FROM sales
  UNION ALL SELECT *, 'commune', commune_key FROM sales WHERE commune_key IS NOT NULL
  UNION ALL SELECT *, 'department', code_departement FROM sales WHERE code_departement IS NOT NULL),
cube AS (
  SELECT annee, type_bien_key, territory_level, territory, count(*) AS sales_count,
         CAST(sum(CAST(valeur_fonciere AS DECIMAL(28,6))) AS DOUBLE) AS transaction_volume,
         median(valeur_fonciere) AS median_price, median(prix_m2) AS median_price_m2,
         median(surface_bati) AS median_surface
  FROM territories
  GROUP BY GROUPING SETS ((annee, type_bien_key, territory_level, territory), (annee, territory_level, territory),
                          (type_bien_key, territory_level, territory), (territory_level, territory))
  HAVING grouping(annee) = 1 OR annee IS NOT NULL)
SELECT c.*, CASE WHEN c.sales_count >= 30 THEN c.median_price_m2 END AS reliable_median,
       (c.median_price_m2 - e.median_price_m2) / e.median_price_m2 AS yoy_change,
       (c.median_price_m2 - a.median_price_m2) / a.median_price_m2 AS gap,
       100 * c.median_price_m2 / b.median_price_m2 AS index_100
FROM cube c
LEFT JOIN cube e ON e.annee = c.annee - 1 AND e.type_bien_key IS NOT DISTINCT FROM c.type_bien_key
  AND e.territory_level = c.territory_level AND e.territory IS NOT DISTINCT FROM c.territory
LEFT JOIN cube a ON a.annee IS NOT DISTINCT FROM c.annee AND a.type_bien_key IS NOT DISTINCT FROM c.type_bien_key
  AND a.territory_level = 'all'
LEFT JOIN cube b ON b.annee = 2020 AND b.type_bien_key IS NOT DISTINCT FROM c.type_bien_key
  AND b.territory_level = c.territory_level AND b.territory IS NOT DISTINCT FROM c.territory
"""

ROLLING_YEAR_MEDIAN_SQL = STAR_CTES.rstrip() + """,
sales AS (
  SELECT commune_key, type_bien_key, prix_m2, year(date_key) * 12 + month(date_key) - 1 AS m
  FROM fact WHERE date_key IS NOT NULL AND commune_key IS NOT NULL),
ends AS (SELECT unnest(range(min(m) + 11, max(m) + 1)) AS e FROM sales),
series AS (
  SELECT commune_key, type_bien_key, e, count(*) AS sales_count,
         CASE WHEN count(*) >= 30 THEN median(prix_m2) END AS median_price_m2
  FROM sales JOIN ends ON m BETWEEN e - 11 AND e GROUP BY ALL)
SELECT s.commune_key, s.type_bien_key, CAST(s.e // 12 * 100 + s.e % 12 + 1 AS INT) AS annee_mois, s.sales_count,
       s.median_price_m2, (s.median_price_m2 - r.median_price_m2) / r.median_price_m2 AS yoy_change
FROM series s LEFT JOIN series r ON r.commune_key = s.commune_key AND r.type_bien_key = s.type_bien_key AND r.e = s.e - 12
"""

_MERGED = f"""
WITH upd AS (SELECT * FROM mutation_lines_update WHERE id_mutation IS NOT NULL),
latest AS (SELECT id_mutation, max(delivered_at) AS d FROM upd GROUP BY 1),
merged AS (
  SELECT {", ".join(c for c in RAW_COLUMNS if c != "commentaire")} FROM mutation_lines
  WHERE id_mutation IS NULL OR id_mutation NOT IN (SELECT id_mutation FROM latest)
  UNION ALL
  SELECT {", ".join("u." + c for c in RAW_COLUMNS if c != "commentaire")}
  FROM upd u JOIN latest l ON u.id_mutation = l.id_mutation AND u.delivered_at = l.d)
"""
APPLY_VINTAGE_UPDATE_SQL = _MERGED + "SELECT * FROM merged"
REFRESH_FACT_AFTER_UPDATE_SQL = _MERGED.rstrip() + f""",
raw2 AS (SELECT {RAW_COLUMN_LIST} FROM (SELECT * FROM merged UNION ALL BY NAME
                                        SELECT * FROM mutation_lines_legacy)),
staged2 AS ({staged_from('raw2')}),
grouped2 AS ({grouped_from('staged2')})
{fact_from('grouped2')}
"""

STREAM_LINES_TO_FACT_SQL = FCT_MUTATION_SQL
STREAM_COMMUNE_ACTIVITY_SQL = DIM_COMMUNE_SQL


def statements() -> dict[str, str]:
    """Every statement, keyed by the job it describes."""
    return {name[: -len("_SQL")].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and name.isupper() and isinstance(sql, str)
            and name not in ("RAW_LINES_SQL",)}
