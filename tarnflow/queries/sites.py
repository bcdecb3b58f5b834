"""Site time-series queries: coverage, episodes, trends, baselines and group comparisons."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators import (
    clipping,
    comparisons,
    flow,
    monthly_series,
    site_series,
    trends,
)
from tarnflow.queries.shared_sql import (
    FINITE_SAMPLES_SQL,
    MEANS_SQL,
    MEASURE_VALUES_SQL,
)
from tarnflow.schemas import SHORT_NAMES
from tarnflow.sources.tables import read_table

_HAS_SAMPLE_KEY_SQL = "site_id IS NOT NULL AND date_smp IS NOT NULL"


def site_sampling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long and how regularly each site has been sampled.

    Identifies sites whose history is long and complete enough for trend analysis.
    """
    return site_series.sampling_coverage(read_table(spark, data_dir, "raw_samples"))


SITE_SAMPLING_COVERAGE_SQL = f"""
SELECT site_id, min(visit) AS first_day, max(visit) AS last_day, count(*) AS visit_count,
    count(DISTINCT year(visit)) AS years_sampled,
    year(last_day) - year(first_day) + 1 - years_sampled AS years_missed,
    max(gap) AS longest_gap_days
FROM (
    SELECT *, visit - lag(visit) OVER (PARTITION BY site_id ORDER BY visit) AS gap
    FROM (SELECT DISTINCT site_id, date_smp::DATE AS visit FROM raw_samples WHERE {_HAS_SAMPLE_KEY_SQL})
)
GROUP BY site_id
"""


def acidic_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a site's acid neutralizing capacity (ANC) was zero or negative.

    These conditions harm aquatic life. An episode lasts until the next visit on which every
    sample has a positive ANC.
    """
    return site_series.find_acidic_episodes(read_table(spark, data_dir, "raw_samples"))


ACIDIC_EPISODES_SQL = f"""
WITH visits AS (
    SELECT site_id, date_smp::DATE AS visit, min(anc_ueq_l) AS anc FROM raw_samples
    WHERE {_HAS_SAMPLE_KEY_SQL} AND isfinite(anc_ueq_l) GROUP BY ALL
), marked AS (
    SELECT *, min(visit) FILTER (anc > 0) OVER (PARTITION BY site_id ORDER BY visit DESC)
        AS recovered_on
    FROM visits
)
SELECT site_id, min(visit) AS first_day, max(visit) AS last_day, count(*) AS visit_count,
    min(anc) AS lowest_anc, recovered_on
FROM marked WHERE anc <= 0 GROUP BY site_id, recovered_on
"""


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive visits with an identical value, per site and measure.

    Each value is plausible in isolation, so row-level validation does not catch these runs.
    """
    return site_series.find_stuck_runs(read_table(spark, data_dir, "raw_samples"))


STUCK_VALUE_RUNS_SQL = f"""
WITH visits AS (
    SELECT site_id, measure_name, date_smp::DATE AS visit,
        CASE WHEN count(DISTINCT measure_value) = 1 THEN min(measure_value) END AS sole_value
    FROM ({MEASURE_VALUES_SQL}) WHERE {_HAS_SAMPLE_KEY_SQL} GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, measure_name ORDER BY visit)
        - row_number() OVER (PARTITION BY site_id, measure_name, sole_value ORDER BY visit) AS run
    FROM visits
)
SELECT site_id, measure_name, min(visit) AS first_day, max(visit) AS last_day,
    count(*) AS visit_count, sole_value AS measure_value
FROM marked WHERE sole_value IS NOT NULL
GROUP BY site_id, measure_name, sole_value, run HAVING visit_count >= 5
"""


def rolling_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 365-day means of the measures for each site and sampling day.

    A full-year window smooths out seasonality while preserving longer-term changes.
    """
    return site_series.rolling_means(read_table(spark, data_dir, "raw_samples"))


ROLLING_SITE_MEANS_SQL = f"""
SELECT site_id, date_smp::DATE AS sample_day, count(*) OVER span AS sample_count,
    avg(ph_lab) OVER span AS avg_ph, avg(so4_ueq_l) OVER span AS avg_sulfate,
    avg(ca_ueq_l) OVER span AS avg_calcium, avg(anc_ueq_l) OVER span AS avg_anc
FROM ({FINITE_SAMPLES_SQL}) WHERE {_HAS_SAMPLE_KEY_SQL}
WINDOW span AS (PARTITION BY site_id ORDER BY date_smp::DATE RANGE INTERVAL 364 DAY PRECEDING)
QUALIFY row_number() OVER (PARTITION BY site_id, date_smp::DATE) = 1
"""


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Theil-Sen trend for each site and measure with at least five years of data.

    Shows which sites are recovering from acidification. The estimate is robust to a few outlier
    years.
    """
    return trends.site_trends(read_table(spark, data_dir, "raw_samples"))


SITE_TRENDS_SQL = f"""
WITH annual AS (
    SELECT site_id, measure_name, year(date_smp)::INTEGER AS y, avg(measure_value) AS level
    FROM ({MEASURE_VALUES_SQL}) WHERE {_HAS_SAMPLE_KEY_SQL} GROUP BY ALL
), slopes AS (
    SELECT site_id, measure_name, a.y AS earlier, b.y AS later,
        CASE WHEN abs(b.level - a.level) <= 1e-9 THEN 0 ELSE (b.level - a.level) / (b.y - a.y) END
            AS slope
    FROM annual a JOIN annual b USING (site_id, measure_name) WHERE a.y < b.y
)
SELECT site_id, measure_name, count(DISTINCT earlier) + 1 AS year_count,
    min(earlier) AS first_year, max(later) AS last_year, median(slope) AS slope_per_year,
    sum(sign(slope))::BIGINT AS kendall_s
FROM slopes GROUP BY site_id, measure_name HAVING year_count >= 5
"""


def ecoregion_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median slope and significant site trend counts per ecoregion and measure.

    A single site's trend is noisy; agreement across a region's sites is stronger evidence.
    """
    return trends.regional_trends(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


ECOREGION_TRENDS_SQL = f"""
WITH scored AS (
    SELECT *, (kendall_s - sign(kendall_s))
        / sqrt(year_count * (year_count - 1) * (2 * year_count + 5) / 18) AS score
    FROM ({SITE_TRENDS_SQL})
)
SELECT ecoregion_iii, measure_name, count(*) AS site_count, median(slope_per_year) AS median_slope,
    count(*) FILTER (score < -1.96) AS falling_sites, count(*) FILTER (score > 1.96) AS rising_sites
FROM scored JOIN (SELECT DISTINCT site_id, ecoregion_iii FROM site_info) USING (site_id)
WHERE ecoregion_iii IS NOT NULL GROUP BY ALL
"""


def clipped_site_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline for each site and measure using iterative sigma clipping.

    Iteration is needed because a large outlier inflates the deviation enough to mask smaller ones.
    """
    return clipping.compute_clipped_baselines(
        read_table(spark, data_dir, "raw_samples")
    )


def ecoregion_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual mean chemistry per ecoregion, weighting sites equally.

    A simple mean over samples would let one automated station dominate its region.
    """
    return comparisons.ecoregion_annual_means(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


ECOREGION_ANNUAL_MEANS_SQL = f"""
SELECT ecoregion_iii, sample_year, count(*) AS site_count, avg(COLUMNS('^avg_'))
FROM (
    SELECT site_id, year(date_smp)::INTEGER AS sample_year, {MEANS_SQL}
    FROM ({FINITE_SAMPLES_SQL}) WHERE {_HAS_SAMPLE_KEY_SQL} GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT site_id, ecoregion_iii FROM site_info WHERE ecoregion_iii IS NOT NULL)
    USING (site_id)
GROUP BY ecoregion_iii, sample_year
"""


def annual_acidity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites per year in each acidity concern class: acute, elevated, moderate and low.

    Recovery appears as sites moving out of the most severe classes.
    """
    return comparisons.count_sites_by_acidity_class(
        read_table(spark, data_dir, "raw_samples")
    )


ANNUAL_ACIDITY_CLASSES_SQL = f"""
WITH annual AS (
    SELECT site_id, year(date_smp)::INTEGER AS sample_year, avg(anc_ueq_l) + 1e-9 AS anc
    FROM raw_samples WHERE {_HAS_SAMPLE_KEY_SQL} AND isfinite(anc_ueq_l) GROUP BY ALL
)
SELECT sample_year,
    CASE WHEN anc < 0 THEN 'acute' WHEN anc < 50 THEN 'elevated' WHEN anc < 100 THEN 'moderate'
        ELSE 'low' END AS concern,
    count(*) AS site_count, count(*) / sum(count(*)) OVER (PARTITION BY sample_year) AS site_share
FROM annual GROUP BY sample_year, concern
"""


def seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average monthly deviation from site means per waterbody type and measure.

    Centering on site means keeps changes in the monthly site mix from appearing as seasonality.
    """
    return comparisons.seasonal_cycle(read_table(spark, data_dir, "raw_samples"))


SEASONAL_CYCLE_SQL = f"""
SELECT waterbody_type, measure_name, month(date_smp)::INTEGER AS sample_month,
    count(*) AS value_count, avg(measure_value) AS mean_value,
    avg(measure_value - site_mean) AS mean_departure
FROM (
    SELECT *, avg(measure_value) OVER (PARTITION BY site_id, measure_name) AS site_mean
    FROM ({MEASURE_VALUES_SQL}) WHERE {_HAS_SAMPLE_KEY_SQL}
)
GROUP BY ALL
"""


def compare_waterbody_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare waterbody types pairwise on each measure using Welch's t-statistic and effect size.

    With many samples even a trivial difference has a large ``welch_t``; ``effect_size`` indicates
    practical significance.
    """
    return comparisons.compare_waterbody_types(
        read_table(spark, data_dir, "raw_samples")
    )


COMPARE_WATERBODY_TYPES_SQL = f"""
WITH types AS (
    SELECT measure_name, waterbody_type AS kind, count(*) AS n, avg(measure_value) AS level,
        var_samp(measure_value) AS v
    FROM ({MEASURE_VALUES_SQL}) GROUP BY ALL HAVING n > 1
)
SELECT measure_name, a.kind AS type_a, b.kind AS type_b, a.n AS count_a, b.n AS count_b,
    a.level - b.level AS mean_diff, mean_diff / nullif(sqrt(a.v / a.n + b.v / b.n), 0) AS welch_t,
    mean_diff / nullif(sqrt((a.v + b.v) / 2), 0) AS effect_size
FROM types a JOIN types b USING (measure_name) WHERE a.kind < b.kind
"""


def flow_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual mean concentrations per gauged site, weighted by discharge at sampling time.

    A few floods carry most of a stream's load, which an unweighted mean understates. Each sample is
    joined to the nearest valid reading within 24 hours. pH is excluded because it is logarithmic.
    """
    readings = read_table(spark, data_dir, "stream_discharge")
    return flow.flow_weighted_means(
        read_table(spark, data_dir, "raw_samples"), readings
    )


_NEAREST_READINGS_SQL = """
readings AS (
    SELECT site_id, measured_at, arg_max(discharge_m3s, reading_id) AS flow FROM stream_discharge
    WHERE measured_at IS NOT NULL AND isfinite(discharge_m3s) AND discharge_m3s >= 0 GROUP BY ALL
), nearest AS (
    SELECT site_id, date_smp,
        first(flow ORDER BY abs(epoch_us(measured_at) - epoch_us(date_smp)), measured_at) AS flow
    FROM (SELECT DISTINCT site_id, date_smp FROM raw_samples) JOIN readings USING (site_id)
    WHERE measured_at BETWEEN date_smp - INTERVAL 24 HOUR AND date_smp + INTERVAL 24 HOUR
    GROUP BY ALL
)
"""

FLOW_WEIGHTED_MEANS_SQL = f"""
WITH {_NEAREST_READINGS_SQL}
SELECT site_id, year(date_smp)::INTEGER AS sample_year, measure_name, count(*) AS value_count,
    count(flow) AS matched_count, avg(measure_value) FILTER (flow IS NOT NULL) AS plain_mean,
    sum(measure_value * flow) / nullif(sum(flow), 0) AS flow_weighted_mean
FROM ({MEASURE_VALUES_SQL}) LEFT JOIN nearest USING (site_id, date_smp)
WHERE {_HAS_SAMPLE_KEY_SQL} AND measure_name <> 'ph_lab' AND site_id IN (SELECT site_id FROM readings)
GROUP BY ALL
"""


def concentration_discharge_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log-log slopes of concentration against discharge for each gauged site.

    A slope near -1 indicates dilution, a slope near 0 indicates soil buffering, and a positive
    slope indicates flushing. A site needs at least ten visits with a discharge reading.
    """
    readings = read_table(spark, data_dir, "stream_discharge")
    return flow.discharge_slopes(read_table(spark, data_dir, "raw_samples"), readings)


CONCENTRATION_DISCHARGE_SLOPES_SQL = f"""
WITH {_NEAREST_READINGS_SQL}, visits AS (
    SELECT site_id, date_smp, measure_name, avg(measure_value) AS level
    FROM ({MEASURE_VALUES_SQL}) WHERE measure_name <> 'ph_lab' GROUP BY ALL
)
SELECT site_id, measure_name, count(*) AS visit_count, regr_slope(ln(level), ln(flow)) AS slope,
    regr_r2(ln(level), ln(flow)) AS r_squared
FROM visits JOIN nearest USING (site_id, date_smp) WHERE level > 0 AND flow > 0 GROUP BY ALL
HAVING count(*) >= 10 AND min(level) < max(level) AND min(flow) < max(flow)
"""


def gap_filled_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's chemistry to monthly means over its date range, filling short gaps.

    Time-series methods need regular intervals. Gaps of up to a year are linearly interpolated and
    flagged as filled; longer gaps remain null, and no values are extrapolated.
    """
    return monthly_series.fill_monthly_gaps(read_table(spark, data_dir, "raw_samples"))


def _gap_fill_sql(name: str) -> str:
    observed_month = f"CASE WHEN {name} IS NOT NULL THEN month_no END"
    gap = f"min({observed_month}) OVER onward - max({observed_month}) OVER so_far"
    prev_value = f"arg_max({name}, month_no) OVER so_far"
    next_value = f"arg_min({name}, month_no) OVER onward"
    fraction = f"(month_no - max({observed_month}) OVER so_far) / greatest({gap}, 1)"
    return f"if({gap} <= 12, {prev_value} + ({next_value} - {prev_value}) * {fraction}, NULL) AS full_{name}"


_FILLED_SQL = ", ".join(
    f"CASE WHEN s.{name} IS NULL AND full_{name} IS NOT NULL THEN '{name}' END"
    for name in SHORT_NAMES.values()
)

GAP_FILLED_MONTHLY_SERIES_SQL = f"""
WITH sampled AS (
    SELECT site_id, 12 * year(date_smp) + month(date_smp) - 1 AS month_no, count(*) AS samples,
        {", ".join(f"avg({measure}) AS {name}" for measure, name in SHORT_NAMES.items())}
    FROM ({FINITE_SAMPLES_SQL}) WHERE {_HAS_SAMPLE_KEY_SQL} GROUP BY ALL
), calendar AS (
    SELECT site_id, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM sampled GROUP BY site_id
), series AS (
    SELECT *, {", ".join(map(_gap_fill_sql, SHORT_NAMES.values()))}
    FROM calendar LEFT JOIN sampled USING (site_id, month_no)
    WINDOW so_far AS (PARTITION BY site_id ORDER BY month_no),
        onward AS (PARTITION BY site_id ORDER BY month_no DESC)
)
SELECT site_id, make_date(month_no // 12, month_no % 12 + 1, 1) AS month_start,
    coalesce(samples, 0) AS sample_count,
    {", ".join(f"full_{name} AS {name}" for name in SHORT_NAMES.values())},
    nullif(concat_ws(',', {_FILLED_SQL}), '') AS filled_columns
FROM series s
"""
