"""Archive profiling: sizes, missing values, annual stats, distributions and correlations."""

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators import boxplots, correlations, elevation, histograms, profile
from tarnflow.queries.shared_sql import FINITE_SAMPLES_SQL, MEASURE_VALUES_SQL
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.tables import read_static, read_table, get_table_path


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and stored columns of the sample, site and method tables.

    Use this as a first check after a load to catch missing rows or columns.
    """
    table_names = ("raw_samples", "site_info", "lab_methods")
    return profile.table_shapes(
        {
            name: read_static(spark, get_table_path(data_dir, name))
            for name in table_names
        }
    )


TABLE_SHAPES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {name}))::INTEGER AS column_count
    """ for name in ("raw_samples", "site_info", "lab_methods"))


def missing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's columns by their percentage of null or NaN values.

    Shows which columns are complete enough to analyze. Empty strings do not count as missing, and
    columns whose percentage rounds to 0.00 are omitted.
    """
    missing_counts = profile.missing_counts(read_table(spark, data_dir, "raw_samples"))
    return profile.missing_shares(missing_counts)


_NAN_AS_NULL_SQL = ", ".join(
    f"CASE WHEN NOT isnan({m}) THEN {m} END AS {m}" for m in MEASURE_COLUMNS
)
MISSING_VALUE_SHARES_SQL = f"""
WITH without_nan AS (SELECT * REPLACE ({_NAN_AS_NULL_SQL}) FROM raw_samples), counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM without_nan)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
), divided AS (
    SELECT *, (SELECT count(*) FROM raw_samples) AS total FROM counts
), shares AS (
    SELECT column_name, missing_count, missing_count * 10000 // total AS whole,
        2 * (missing_count * 10000 % total) - total AS beyond_half,
        (whole + (beyond_half > 0 OR beyond_half = 0 AND whole % 2 = 1)::INT) / 100 AS missing_pct
    FROM divided WHERE total > 0
)
SELECT row_number() OVER (ORDER BY missing_pct DESC, column_name)::INTEGER AS rank_no,
    column_name, missing_count, missing_pct
FROM shares WHERE missing_pct > 0
"""


def distinct_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sites, distinct programs and rows per waterbody type.

    Strings are compared exactly, so misspelled types appear as separate types.
    """
    return profile.distinct_summary(read_table(spark, data_dir, "raw_samples"))


DISTINCT_VALUE_SUMMARY_SQL = """
SELECT 'sites' AS kind, NULL::VARCHAR AS label, count(DISTINCT site_id) AS total FROM raw_samples
UNION ALL SELECT 'programs', NULL, count(DISTINCT program_id) FROM raw_samples
UNION ALL SELECT 'waterbody_type', waterbody_type, count(*) FROM raw_samples GROUP BY waterbody_type
"""


def annual_samples_and_ph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count and mean pH per sample year.

    Gives a basic view of sampling effort and acidity over time. The mix of sites changes from year
    to year, which ``site_adjusted_annual_ph`` corrects for.
    """
    return profile.annual_summary(read_table(spark, data_dir, "raw_samples"))


ANNUAL_SAMPLES_AND_PH_SQL = f"""
SELECT year(date_smp)::INTEGER AS sample_year, count(*) AS sample_count, avg(ph_lab) AS avg_ph
FROM ({FINITE_SAMPLES_SQL}) WHERE date_smp IS NOT NULL GROUP BY ALL
"""


def _histogram_sql(values_sql: str) -> str:
    return f"""
    WITH points AS ({values_sql}), ranges AS (
        SELECT series, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS padding,
            min(x) - padding AS low, (max(x) + padding - low) / 30 AS width
        FROM points GROUP BY series
    ), bins AS (
        SELECT series, bin_no::INTEGER AS bin_no, low + bin_no * width AS bin_low,
            low + (bin_no + 1) * width AS bin_high
        FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges)
    )
    SELECT series, bin_no, bin_low, bin_high,
        count(*) FILTER (x >= bin_low - 1e-9 AND (x < bin_high - 1e-9 OR bin_no = 29)) AS total
    FROM bins JOIN points USING (series) GROUP BY ALL
    """


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each measure.

    The bins span all finite values, including implausible ones, so outliers show as isolated bins.
    """
    return histograms.measure_histograms(read_table(spark, data_dir, "raw_samples"))


_POINTS_SQL = (
    f"SELECT measure_name AS series, measure_value AS x FROM ({MEASURE_VALUES_SQL})"
)
MEASURE_HISTOGRAMS_SQL = f"""
SELECT * RENAME (series AS measure_name, total AS value_count)
FROM ({_histogram_sql(_POINTS_SQL)})
"""


def elevation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of samples by site elevation.

    Each site is counted once per sample, which shows which elevations are sampled most.
    """
    return elevation.elevation_histogram(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


_ELEVATIONS_SQL = """
SELECT 'elevation' AS series, site_elev AS x
FROM raw_samples JOIN site_info USING (site_id) WHERE isfinite(site_elev)
"""
ELEVATION_HISTOGRAM_SQL = f"""
SELECT bin_no, bin_low, bin_high, total AS sample_count FROM ({_histogram_sql(_ELEVATIONS_SQL)})
"""


def elevation_ph_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples for each distinct pair of site elevation and pH.

    Shows whether acidity increases with elevation. The result is not downsampled; use
    ``scatter_point_sample`` for a subset small enough to plot.
    """
    return elevation.elevation_ph_points(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


ELEVATION_PH_POINTS_SQL = """
SELECT site_elev, ph_lab, count(*) AS point_count FROM raw_samples JOIN site_info USING (site_id)
WHERE isfinite(site_elev) AND isfinite(ph_lab) GROUP BY ALL
"""


def scatter_point_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of (elevation, pH) points to plot per waterbody type.

    Types with fewer than ``size`` points are returned in full. ``group_size`` is each type's point
    count before sampling.
    """
    samples_df, sites_df = (
        read_table(spark, data_dir, name) for name in ("raw_samples", "site_info")
    )
    return elevation.sample_elevation_ph_points(samples_df, sites_df, size, seed)


def chemistry_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the four measures, one row per cell.

    Uses pairwise-complete observations, so a row without calcium still contributes to the
    correlation of pH and sulfate. The correlation is null if either measure is constant.
    """
    return correlations.correlation_matrix(read_table(spark, data_dir, "raw_samples"))


CHEMISTRY_CORRELATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM raw_samples WHERE isfinite({a}) AND isfinite({b})
    """ for a, b in product(MEASURE_COLUMNS, repeat=2))


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation for each pair of measures.

    It is robust to outliers and captures nonlinear monotonic relationships that Pearson's r
    understates, such as that between pH and acid neutralizing capacity.
    """
    return correlations.rank_correlations(read_table(spark, data_dir, "raw_samples"))


RANK_CORRELATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pair_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
    FROM (
        SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2 AS x,
            rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2 AS y
        FROM raw_samples WHERE isfinite({a}) AND isfinite({b})
    )
    """ for a, b in combinations(MEASURE_COLUMNS, 2))


def waterbody_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per measure and waterbody type.

    Used for box plots that compare lakes, streams and other waterbody types.
    """
    return boxplots.box_statistics(read_table(spark, data_dir, "raw_samples"))


_VALUES_WITH_FENCES_SQL = f"""
WITH vals AS ({MEASURE_VALUES_SQL}), boxes AS (
    SELECT waterbody_type, measure_name, quantile_cont(measure_value, 0.25) AS q1,
        quantile_cont(measure_value, 0.5) AS q2, quantile_cont(measure_value, 0.75) AS q3
    FROM vals GROUP BY ALL
)
SELECT *, CASE WHEN measure_value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
    WHEN measure_value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM vals JOIN boxes USING (waterbody_type, measure_name)
"""
WATERBODY_BOX_STATS_SQL = f"""
SELECT waterbody_type, measure_name, count(*) AS value_count,
    least(min(measure_value) FILTER (side IS NULL), q1) AS whisker_low, q1, q2, q3,
    greatest(max(measure_value) FILTER (side IS NULL), q3) AS whisker_high,
    count(side) AS outlier_count
FROM ({_VALUES_WITH_FENCES_SQL}) GROUP BY waterbody_type, measure_name, q1, q2, q3
"""


def waterbody_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside the 1.5 * IQR fences for their measure and waterbody type.

    Each outlier includes its site and date so it can be looked up in the lab's records.
    """
    return boxplots.find_iqr_outliers(read_table(spark, data_dir, "raw_samples"))


WATERBODY_OUTLIERS_SQL = f"""
SELECT site_id, date_smp, waterbody_type, measure_name, measure_value, side
FROM ({_VALUES_WITH_FENCES_SQL}) WHERE side IS NOT NULL
"""


def approx_box_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per measure and waterbody type in a single pass.

    Use this when the exact ``waterbody_box_stats`` would be too expensive. Counts, minimums and
    maximums are still exact.
    """
    return boxplots.approximate_quartiles(read_table(spark, data_dir, "raw_samples"))
