"""Data quality audits for the sample sheet, conflicting values, site catalog and lab methods."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators import (
    catalog_audits,
    cells,
    lab_methods,
    quality_control,
    samples,
)
from tarnflow.operators.decoding import decode_records
from tarnflow.queries.shared_sql import (
    PAYLOAD_RECORDS_SQL,
    FINITE_SAMPLES_SQL,
    MEASURE_VALUES_SQL,
    TYPED_SHEET_SQL,
    parse_decimal_sql,
)
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.tables import read_table, spread


def sheet_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and measure cells in the sample sheet that fail to parse.

    Type conversion silently turns these cells into nulls, so they need correcting in the workbook.
    Blank cells and implausible but parseable values are not reported.
    """
    return cells.find_parse_errors(read_table(spark, data_dir, "sample_sheet"))


SHEET_CELL_ERRORS_SQL = f"WITH typed AS ({TYPED_SHEET_SQL})" + " UNION ALL ".join(f"""
    SELECT row_no, '{name}' AS column_name, cells.{name} AS cell_text
    FROM sample_sheet cells JOIN typed USING (row_no)
    WHERE trim(cells.{name}, ' ') <> '' AND typed.{name} IS NULL
    """ for name in ("date_smp", *MEASURE_COLUMNS))


def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples whose records have conflicting values for the same measure.

    Deduplication keeps only the latest record; this shows where it discards a different value and
    how far apart the values are. Missing values do not count as conflicts.
    """
    return samples.find_conflicting_values(read_table(spark, data_dir, "raw_samples"))


CONFLICTING_SAMPLES_SQL = f"""
SELECT site_id, date_smp, sample_location, sample_type, measure_name,
    count(DISTINCT measure_value) AS distinct_values, min(measure_value) AS least_value,
    max(measure_value) AS greatest_value
FROM ({MEASURE_VALUES_SQL}) WHERE site_id IS NOT NULL AND date_smp IS NOT NULL
GROUP BY ALL HAVING distinct_values > 1
"""


def site_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the site sheet against the stored catalog to find added, removed and changed sites.

    Review this before loading a new version of the sheet: changing a site's program, coordinates or
    elevation also changes the enrichment of all its historical samples.
    """
    new_catalog_df = cells.parse_site_positions(
        read_table(spark, data_dir, "site_sheet")
    )
    return catalog_audits.diff_catalogs(
        read_table(spark, data_dir, "site_info"), new_catalog_df
    )


def _site_value_sets_sql(table: str, numeric_template: str) -> str:
    numeric_aggs = ", ".join(
        f"list_sort(list(DISTINCT {numeric_template.replace('CELL', name)})) AS {name}"
        for name in ("latdd", "londd", "site_elev")
    )
    return f"""
    SELECT site_id, count(*) AS listings,
        list_sort(list(DISTINCT nullif(program_id, ''))) AS program_id, {numeric_aggs}
    FROM {table} WHERE site_id <> '' GROUP BY site_id
    """


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ("program_id", "latdd", "londd", "site_elev")
)
SITE_CATALOG_CHANGES_SQL = f"""
SELECT site_id,
    CASE WHEN o.listings IS NULL THEN 'added' WHEN n.listings IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_DIFFERING_COLUMNS_SQL}) END
        AS changed_columns,
    coalesce(o.listings, 0) AS old_rows, coalesce(n.listings, 0) AS new_rows
FROM ({_site_value_sets_sql("site_info", "CASE WHEN isfinite(CELL) THEN CELL END")}) o
FULL JOIN ({_site_value_sets_sql("site_sheet", parse_decimal_sql("CELL"))}) n USING (site_id)
WHERE changed_columns IS DISTINCT FROM ''
"""


def site_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity with the site catalog and report the first issue per site.

    During enrichment, a site missing from the catalog gets no coordinates, a duplicate entry
    duplicates its samples, and a program mismatch may join them to the wrong lab methods.
    """
    return catalog_audits.audit_site_enrichment(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


SITE_REFERENCE_AUDIT_SQL = """
WITH sampled AS (
    SELECT site_id, count(*) AS samples, count(*) FILTER (foreign_program) AS foreign_samples
    FROM (
        SELECT site_id, program_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM site_info s WHERE s.site_id = r.site_id AND s.program_id = r.program_id
        ) AS foreign_program
        FROM raw_samples r
    )
    GROUP BY site_id
), listed AS (SELECT site_id, count(*) AS listings FROM site_info GROUP BY site_id)
SELECT site_id,
    CASE WHEN listings IS NULL THEN 'not_in_catalog' WHEN samples IS NULL THEN 'never_sampled'
        WHEN listings > 1 THEN 'listed_repeatedly' WHEN foreign_samples > 0 THEN 'other_program'
    END AS finding,
    coalesce(samples, 0) AS sample_rows, coalesce(listings, 0) AS catalog_rows,
    CASE WHEN listings IS NULL THEN 0 ELSE coalesce(foreign_samples, 0) END AS other_program_rows
FROM sampled FULL JOIN listed USING (site_id) WHERE site_id IS NOT NULL AND finding IS NOT NULL
"""


def misspelled_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog IDs for unmatched site IDs that differ only by case, spaces or leading zeros.

    IDs are matched exactly everywhere else, so each variant counts as a separate site until it is
    corrected.
    """
    return catalog_audits.fuzzy_match_sites(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


MISSPELLED_SITE_IDS_SQL = """
WITH unlisted AS (
    SELECT site_id, count(*) AS sample_rows FROM raw_samples ANTI JOIN site_info USING (site_id)
    GROUP BY site_id
)
SELECT u.*, min(s.site_id) AS catalog_id, count(DISTINCT s.site_id) AS candidate_count
FROM unlisted u JOIN site_info s
    ON ltrim(upper(trim(u.site_id, ' ')), '0') = ltrim(upper(trim(s.site_id, ' ')), '0')
GROUP BY ALL
"""


def method_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which a program's values have zero or multiple documented lab methods.

    These values cannot be traced to a single method, which makes them weak evidence for a trend.
    Method year ranges are inclusive, and a missing bound is treated as open-ended.
    """
    return lab_methods.find_method_coverage_issues(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "lab_methods"),
    )


_VALUES_WITH_METHODS_SQL = f"""
SELECT DISTINCT value_no, v.program_id, measure_name, measure_value, sample_year, method_name
FROM (
    SELECT *, row_number() OVER () AS value_no, year(date_smp)::INTEGER AS sample_year
    FROM ({MEASURE_VALUES_SQL}) WHERE date_smp IS NOT NULL
) v
LEFT JOIN lab_methods m
    ON v.program_id = m.program_id AND upper(measure_name) = parameter_name
    AND method_name IS NOT NULL AND (start_year IS NULL OR start_year <= sample_year)
    AND (end_year IS NULL OR isnan(end_year) OR sample_year <= end_year)
"""
METHOD_COVERAGE_BY_YEAR_SQL = f"""
SELECT program_id, measure_name, sample_year, count(DISTINCT value_no) AS value_count,
    count(DISTINCT method_name) AS method_count
FROM ({_VALUES_WITH_METHODS_SQL}) GROUP BY ALL HAVING method_count <> 1
"""


def measure_stats_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each program's values by the lab method in effect when they were sampled.

    Shows whether a program's methods differ in mean or variance. A value counts toward every
    method in effect in its sample year, or toward a null method name if there is none.
    """
    return lab_methods.statistics_by_method(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "lab_methods"),
    )


MEASURE_STATS_BY_METHOD_SQL = f"""
SELECT program_id, measure_name, method_name, count(*) AS value_count,
    avg(measure_value) AS mean_value, stddev_samp(measure_value) AS std_value,
    min(sample_year) AS first_year, max(sample_year) AS last_year
FROM ({_VALUES_WITH_METHODS_SQL}) GROUP BY ALL
"""


def method_change_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year shift, paired by site, for each of a program's method changes.

    A shift shared by all sites in that year may be a lab artifact rather than a real change.
    """
    return lab_methods.method_change_shifts(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "lab_methods"),
    )


METHOD_CHANGE_SHIFTS_SQL = f"""
WITH annual AS (
    SELECT program_id, site_id, measure_name, year(date_smp)::INTEGER AS y,
        avg(measure_value) AS level
    FROM ({MEASURE_VALUES_SQL}) GROUP BY ALL
), shifts AS (
    SELECT program_id, measure_name, b.y AS change_year, b.level - a.level AS shift
    FROM annual a JOIN annual b USING (program_id, site_id, measure_name) WHERE b.y = a.y + 1
)
SELECT program_id, measure_name, change_year, count(*) AS site_count, avg(shift) AS mean_shift,
    CASE WHEN stddev(shift) > 1e-9 THEN mean_shift / stddev(shift) * sqrt(count(*)) END AS paired_t
FROM shifts s
WHERE EXISTS (
    SELECT 1 FROM lab_methods old JOIN lab_methods new USING (program_id, parameter_name)
    WHERE new.program_id = s.program_id AND parameter_name = upper(measure_name)
        AND old.start_year < change_year AND new.start_year = change_year
)
GROUP BY program_id, measure_name, change_year
"""


def field_duplicate_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate precision per program by comparing field duplicates to same-visit regular samples.

    Trends or differences between sites that are smaller than this precision are not meaningful.
    """
    return quality_control.duplicate_precision(
        read_table(spark, data_dir, "raw_samples")
    )


FIELD_DUPLICATE_PRECISION_SQL = f"""
WITH visits AS (
    SELECT program_id, site_id, date_smp, measure_name,
        avg(DISTINCT measure_value) FILTER (sample_type = 'Field duplicate')
            - avg(DISTINCT measure_value) FILTER (sample_type IS DISTINCT FROM 'Field duplicate')
            AS difference
    FROM ({MEASURE_VALUES_SQL}) WHERE site_id IS NOT NULL AND date_smp IS NOT NULL GROUP BY ALL
)
SELECT program_id, measure_name, count(*) AS pair_count, avg(difference) AS mean_difference,
    median(abs(difference)) AS median_abs_difference,
    sqrt(sum(difference * difference) / (2 * count(*))) AS precision_sd
FROM visits WHERE difference IS NOT NULL GROUP BY ALL
"""


def incoming_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift between each program's topic records and its archived records.

    A unit or calibration change shifts the whole distribution even if each value looks plausible.
    ``drifted`` is the result of a Kolmogorov-Smirnov test at the 5% significance level.
    """
    topic_df = decode_records(spread(read_table(spark, data_dir, "sample_messages")))
    return quality_control.distribution_drift(
        read_table(spark, data_dir, "raw_samples"), topic_df
    )


INCOMING_DISTRIBUTION_DRIFT_SQL = f"""
WITH sides AS (
    SELECT *, false AS is_new FROM ({FINITE_SAMPLES_SQL})
    UNION ALL SELECT *, true FROM ({PAYLOAD_RECORDS_SQL})
), shares AS (
    SELECT program_id, measure_name,
        count(*) FILTER (NOT is_new) OVER series AS old_count,
        count(*) FILTER (is_new) OVER series AS new_count,
        count(*) FILTER (NOT is_new) OVER up_to / nullif(old_count, 0) AS old_share,
        count(*) FILTER (is_new) OVER up_to / nullif(new_count, 0) AS new_share
    FROM sides UNPIVOT (measure_value FOR measure_name IN ({", ".join(MEASURE_COLUMNS)}))
    WINDOW series AS (PARTITION BY program_id, measure_name),
        up_to AS (PARTITION BY program_id, measure_name ORDER BY measure_value)
)
SELECT program_id, measure_name, old_count, new_count,
    max(abs(old_share - new_share)) AS ks_distance,
    1.358 * sqrt(1 / nullif(old_count, 0) + 1 / nullif(new_count, 0)) AS drift_limit,
    ks_distance > drift_limit AS drifted
FROM shares GROUP BY program_id, measure_name, old_count, new_count
"""
