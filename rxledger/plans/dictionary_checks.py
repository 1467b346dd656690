"""Drug dictionary reports: key anomalies and spelling variants of generic names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.plans import sql_common as sql
from rxledger.sources import drug_lookup, tables

# White space as Java regular expressions see it.
_EDGE_SPACE = r"^\s|\s$"


def lookup_key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (file_name, lookup_key), the anomalies of its entry:
    key_differs_from_id, repeated_key (more than once in the file or also in
    another file; every file holding it is listed), shared_id (the entry kept
    for the key shares its id with another kept key) and untrimmed_name."""
    entries = drug_lookup.lookup_entries(tables.lookup_files(spark, tables_dir))
    in_file = Window.partitionBy("file_name", "lookup_key")
    per_file = (
        entries.withColumn("n_in_file", F.count(F.lit(1)).over(in_file))
        .withColumn("last_pos", F.max("pos").over(in_file))
        .where(F.col("pos") == F.col("last_pos"))
        .withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("lookup_key")))
    )
    kept = drug_lookup.kept_entries(entries)
    shared = (
        kept.withColumn("keys_with_id", F.count(F.lit(1)).over(Window.partitionBy("ndc_9")))
        .where(F.col("keys_with_id") > 1)
        .select("file_name", "lookup_key", F.lit(True).alias("shared"))
    )
    flagged = per_file.join(shared, ["file_name", "lookup_key"], "left")
    found = F.array_compact(
        F.array(
            F.when(F.col("ndc_9") != F.col("lookup_key"), F.lit("key_differs_from_id")),
            F.when((F.col("n_in_file") > 1) | (F.col("files") > 1), F.lit("repeated_key")),
            F.when(F.col("shared").isNotNull(), F.lit("shared_id")),
            F.when(F.col("generic_name").rlike(_EDGE_SPACE), F.lit("untrimmed_name")),
        )
    )
    return flagged.select("file_name", "lookup_key", F.explode(found).alias("anomaly"))


def normal_generic_name(c: Column) -> Column:
    """Lower-case, white space trimmed and collapsed, whole word 'hcl' read as
    'hydrochloride'."""
    lowered = F.lower(c)
    trimmed = F.regexp_replace(lowered, r"^\s+|\s+$", "")
    collapsed = F.regexp_replace(trimmed, r"\s+", " ")
    return F.regexp_replace(collapsed, r"\bhcl\b", "hydrochloride")


def generic_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of dictionary generic names that differ only in case, spacing or
    the hcl/hydrochloride spelling, which the summary treats as different drugs."""
    kept = drug_lookup.prepare_drug_lookup(tables.lookup_files(spark, tables_dir))
    return (
        kept.withColumn("normal_name", normal_generic_name(F.col("generic_name")))
        .groupBy("normal_name")
        .agg(
            F.countDistinct("generic_name").alias("variants"),
            F.array_sort(F.collect_set("generic_name")).alias("names"),
            F.countDistinct("ndc_9").alias("products"),
        )
        .where(F.col("variants") >= 2)
    )


# Reference SQL (DuckDB) stating the result of each report above.
LOOKUP_KEY_ANOMALIES_SQL = f"""WITH {sql.LOOKUP_CTE},
per_file AS (
    SELECT file_name, lookup_key, ndc_9, generic_name,
           count(*) OVER (PARTITION BY file_name, lookup_key) AS n_in_file,
           pos = max(pos) OVER (PARTITION BY file_name, lookup_key) AS is_last
    FROM lookup_entries
),
files AS (SELECT lookup_key, count(DISTINCT file_name) AS files FROM lookup_entries GROUP BY lookup_key),
shared AS (
    SELECT file_name, lookup_key FROM lookup_kept
    WHERE ndc_9 IN (SELECT ndc_9 FROM lookup_kept GROUP BY ndc_9 HAVING count(*) > 1)
),
last AS (
    SELECT p.*, f.files, s.lookup_key IS NOT NULL AS is_shared
    FROM per_file p JOIN files f USING (lookup_key)
    LEFT JOIN shared s ON s.file_name = p.file_name AND s.lookup_key = p.lookup_key
    WHERE p.is_last
)
SELECT file_name, lookup_key, 'key_differs_from_id' AS anomaly FROM last WHERE ndc_9 <> lookup_key
UNION ALL
SELECT file_name, lookup_key, 'repeated_key' FROM last WHERE n_in_file > 1 OR files > 1
UNION ALL
SELECT file_name, lookup_key, 'shared_id' FROM last WHERE is_shared
UNION ALL
SELECT file_name, lookup_key, 'untrimmed_name' FROM last
WHERE regexp_matches(generic_name, '^\\s|\\s$')"""

GENERIC_NAME_VARIANTS_SQL = f"""WITH {sql.LOOKUP_CTE},
normal AS (
    SELECT *, regexp_replace(
                regexp_replace(
                  regexp_replace(lower(generic_name), '^\\s+|\\s+$', '', 'g'),
                  '\\s+', ' ', 'g'),
                '\\bhcl\\b', 'hydrochloride', 'g') AS normal_name
    FROM lookup
)
SELECT normal_name, count(DISTINCT generic_name) AS variants,
       list_sort(list(DISTINCT generic_name)) AS names,
       count(DISTINCT ndc_9) AS products
FROM normal GROUP BY normal_name
HAVING count(DISTINCT generic_name) >= 2"""
