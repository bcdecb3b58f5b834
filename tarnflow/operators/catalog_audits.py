"""Site catalog audits: diffs between catalog versions and reconciliation against the samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite
from tarnflow.functions.parsing import text_or_null
from tarnflow.operators.enrichment import SITE_POSITION

_COMPARED_COLUMNS = ("program_id", *SITE_POSITION)


def _count_rows_by_source(**sources: DataFrame) -> DataFrame:
    """Count each distinct row in two same-schema DataFrames; keywords name the count columns."""
    left, right = (df.withColumn("side", F.lit(name)) for name, df in sources.items())
    return (
        left.unionByName(right)
        .groupBy(left.drop("side").columns)
        .agg(*(F.count_if(F.col("side") == name).alias(name) for name in sources))
    )


def _unpivot_catalog(sites: DataFrame) -> DataFrame:
    """Return one row per catalog row and compared column, with the value as text or number."""
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    column_values = [("program_id", text_or_null(F.col("program_id")), null_double)]
    column_values += [(name, null_string, finite(name)) for name in SITE_POSITION]
    structs = [
        F.struct(
            F.lit(name).alias("column_name"), text.alias("text"), number.alias("number")
        )
        for name, text, number in column_values
    ]
    return sites.filter(F.col("site_id") != "").select(
        "site_id", F.inline(F.array(*structs))
    )


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the sites that were added, removed, or changed in program, position or elevation.

    A site may have several rows, so a column counts as changed when its set of values differs.
    """
    counts = _count_rows_by_source(
        in_old=_unpivot_catalog(old), in_new=_unpivot_catalog(new)
    )
    is_unmatched = (F.col("in_old") == 0) | (F.col("in_new") == 0)
    changed_cols = [
        F.max(F.when(is_unmatched & (F.col("column_name") == name), name))
        for name in _COMPARED_COLUMNS
    ]
    is_first_column = F.col("column_name") == _COMPARED_COLUMNS[0]
    site_diffs = counts.groupBy("site_id").agg(
        F.concat_ws(",", *changed_cols).alias("differing"),
        F.sum(F.when(is_first_column, F.col("in_old"))).alias("old_rows"),
        F.sum(F.when(is_first_column, F.col("in_new"))).alias("new_rows"),
    )
    change_kind = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return site_diffs.filter(F.col("differing") != "").select(
        "site_id",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.col("differing")).alias("changed_columns"),
        "old_rows",
        "new_rows",
    )


def audit_site_enrichment(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the sites that are uncataloged, unsampled, duplicated or have a program mismatch."""
    program_counts = _count_rows_by_source(
        sampled=records.select("site_id", "program_id").dropna(subset="site_id"),
        listed=sites.select("site_id", "program_id").dropna(subset="site_id"),
    )
    is_program_mismatch = F.col("program_id").isNotNull() & (F.col("listed") == 0)
    mismatch_count = F.sum(F.when(is_program_mismatch, F.col("sampled")).otherwise(0))
    site_counts = program_counts.groupBy("site_id").agg(
        F.sum("sampled").alias("sample_rows"),
        F.sum("listed").alias("catalog_rows"),
        F.when(F.sum("listed") > 0, mismatch_count)
        .otherwise(0)
        .alias("other_program_rows"),
    )
    finding = (
        F.when(F.col("catalog_rows") == 0, "not_in_catalog")
        .when(F.col("sample_rows") == 0, "never_sampled")
        .when(F.col("catalog_rows") > 1, "listed_repeatedly")
        .when(F.col("other_program_rows") > 0, "other_program")
    )
    return site_counts.filter(finding.isNotNull()).select(
        "site_id",
        finding.alias("finding"),
        "sample_rows",
        "catalog_rows",
        "other_program_rows",
    )


def fuzzy_match_sites(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Match sampled site IDs missing from the catalog to catalog IDs with the same normalized form.

    Case, surrounding spaces and leading zeros are ignored. ``catalog_id`` is the minimum of the
    ``candidate_count`` matches, so it is a safe correction only where that count is 1.
    """
    id_counts = _count_rows_by_source(
        sample_rows=records.select("site_id").dropna(),
        listed=sites.select("site_id").dropna(),
    )
    normalized_id_window = Window.partitionBy(
        F.ltrim(F.upper(F.trim("site_id")), F.lit("0"))
    )
    catalog_id = F.when(F.col("listed") > 0, F.col("site_id"))
    match_cols = {
        "catalog_id": F.min(catalog_id).over(normalized_id_window),
        "candidate_count": F.count(catalog_id).over(normalized_id_window),
    }
    return (
        id_counts.withColumns(match_cols)
        .filter((F.col("listed") == 0) & (F.col("candidate_count") > 0))
        .drop("listed")
    )
