"""Record validation rules."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite
from tarnflow.schemas import MEASURE_COLUMNS

PH_RANGE = (0.0, 14.0)


def _rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its condition. A null result does not count as a violation."""
    return {
        "no_site": F.coalesce(F.trim("site_id"), F.lit("")) == "",
        "no_sample_date": F.col("date_smp").isNull(),
        "no_ingestion_time": F.col("ingestion_timestamp").isNull(),
        "sampled_after_ingestion": F.col("date_smp") > F.col("ingestion_timestamp"),
        "no_measures": F.coalesce(*map(finite, MEASURE_COLUMNS)).isNull(),
        "ph_out_of_range": ~finite("ph_lab").between(*PH_RANGE),
        # Acid neutralizing capacity is excluded because negative values are valid in acidic water.
        "negative_concentration": (finite("so4_ueq_l") < 0) | (finite("ca_ueq_l") < 0),
    }


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and rejected, adding comma-separated ``reasons`` to the latter."""
    rules = _rejection_rules()
    is_rejected = reduce(or_, rules.values()).eqNullSafe(True)
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in rules.items())
    )
    return records.filter(~is_rejected), records.filter(is_rejected).withColumn(
        "reasons", reasons
    )
