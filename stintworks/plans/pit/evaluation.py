"""Evaluate the pit model on a holdout season."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stintworks.operators.frames import aggregate_by
from stintworks.operators.running import with_running_aggregate
from stintworks.plans.pit import training
from stintworks.plans.pit.model import DEFAULT_MAX_DEPTH, PitModel, predict_advice
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

ADVICE_COLUMNS = (
    *training.LAP_RESULT_KEY,
    "tyre_life",
    "pitted",
    "pit_probability",
    "advice",
)

_BUCKETS_PER_UNIT_SCORE = 4096


def score_holdout_season(
    tables: Tables, season: int, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Fit on the seasons before `season` and score the laps of `season`."""
    dataset = written(training.build_rows_with_session_weather(tables))
    training_set = dataset.where(f"season < {int(season)}").dropna()
    predictions = predict_advice(
        PitModel.fit(training_set, max_depth), dataset.where(f"season = {int(season)}")
    )
    return written(predictions.select(*ADVICE_COLUMNS))


def area_under_roc(df: DataFrame, score_column: str) -> float | None:
    """Compute the exact ROC AUC for the `pitted` label, giving tied scores half credit."""
    label_counts = aggregate_by(
        df, [score_column], stops="sum(pitted)", others="sum(1 - pitted)"
    )
    cumulative_counts = with_running_aggregate(
        label_counts,
        "others_so_far",
        "sum",
        "others",
        group=[],
        order=[score_column],
        blocks=[f"floor(DOUBLE({score_column}) * {_BUCKETS_PER_UNIT_SCORE})"],
    )
    u_statistic = "sum(stops * (others_so_far - others / 2))"
    return cumulative_counts.selectExpr(
        f"try_divide({u_statistic}, DOUBLE(sum(stops)) * sum(others))"
    ).first()[0]


def build_quality_report(predictions: DataFrame) -> DataFrame:
    """Report observed and predicted pit rates per advice category, with the overall ROC AUC."""
    rates = aggregate_by(
        predictions,
        ["advice"],
        lap_count="count(*)",
        pit_rate="avg(pitted)",
        expected_pit_rate="avg(pit_probability)",
    )
    auc = area_under_roc(predictions, "pit_probability")
    return rates.withColumn("area_under_roc", lit(auc).cast("double"))
