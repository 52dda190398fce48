"""Evaluate external classifiers against human labels and against each other."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import (
    first_matching_label,
    is_true,
    null_to_empty_array,
    safe_divide,
)
from tallyhouse.operators.picks import first_per_key, latest
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.plans.fit.verdicts import (
    FLAGS,
    HUMAN_JUDGE,
    INDUSTRIES,
    get_latest_verdicts,
    verdict_error_conditions,
)
from tallyhouse.sources.delimited import read_json_lines, write_json_lines
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import run_concurrently, stage
from tallyhouse.sources.warehouse import Warehouse

# Minimum accuracy thresholds for releasing a classifier.
INDUSTRY_GATE = 0.90
FLAG_GATE = 0.85
DIMENSION_GATE = 0.80

VOTERS = {"vote_a": "model_a", "vote_b": "model_b", "vote_c": "model_c"}


def get_latest_human_labels(verdicts: DataFrame) -> DataFrame:
    """Return the latest human verdict for each account, whether or not it is valid."""
    return get_latest_verdicts(verdicts, HUMAN_JUDGE).select(
        "account_id", "industry", *FLAGS, "dims"
    )


def filter_valid_cases(labels: DataFrame) -> DataFrame:
    """Return the labels that pass validation and can be used as test cases."""
    return labels.filter(first_matching_label(verdict_error_conditions()).isNull())


def _join_predictions(cases: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join each case to the latest prediction (``said``) from every classifier that scored it."""
    model_verdicts = verdicts.filter(F.col("judge") != HUMAN_JUDGE)
    prediction_col = F.struct(
        "industry", *(is_true(name).alias(name) for name in FLAGS)
    ).alias("said")
    predictions = first_per_key(
        model_verdicts, ["account_id", "judge"], [F.desc("judged_at")]
    )
    return cases.join(
        predictions.select("account_id", "judge", prediction_col), "account_id"
    )


def _cross_join_judges(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Cross join ``df`` with all classifiers, so those without predictions are still reported with zero scores."""
    judges = verdicts.filter(F.col("judge") != HUMAN_JUDGE).agg(F.collect_set("judge"))
    return (
        df.withColumn("judges", judges.scalar())
        .withColumn("judge", F.explode("judges"))
        .drop("judges")
    )


def _matches_label(column: str) -> Column:
    return is_true(F.col(f"said.{column}") == F.col(column))


def _is_exact_match() -> Column:
    return is_true(F.col("said") == F.struct("industry", *FLAGS))


def compute_industry_scores(
    cases: DataFrame, predictions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute each classifier's accuracy, macro-F1 over the industries in ``cases``, and exact match rate."""
    keys = ["judge", "industry"]
    label_counts = cases.groupBy("industry").agg(F.count("*").alias("labelled"))
    match_counts = predictions.groupBy(*keys).agg(
        F.count("*").alias("answered"),
        F.count_if(_matches_label("industry")).alias("right"),
        F.count_if(_is_exact_match()).alias("exact"),
    )
    prediction_counts = predictions.groupBy("judge", "said.industry").agg(
        F.count("*").alias("named")
    )
    class_counts = (
        _cross_join_judges(label_counts, verdicts)
        .join(match_counts, keys, "left")
        .join(prediction_counts, keys, "left")
        .fillna(0)
    )
    scores = class_counts.groupBy("judge").agg(
        F.sum("labelled").alias("cases"),
        F.expr("sum(labelled - answered)").alias("missing"),
        safe_divide(F.sum("right"), F.sum("labelled")).alias("accuracy"),
        F.avg(2 * F.col("right") / (F.col("labelled") + F.col("named"))).alias(
            "macro_f1"
        ),
        safe_divide(F.sum("exact"), F.sum("labelled")).alias("exact_match"),
    )
    return scores.withColumn("passed", F.col("accuracy") >= INDUSTRY_GATE)


def find_coverage_gaps(cases: DataFrame) -> dict:
    """Return the industries with no test case and the flags that lack a positive or a negative example."""
    distinct_values = cases.agg(
        *(F.collect_set(name).alias(name) for name in ("industry", *FLAGS))
    ).first()
    return {
        "industries_without_case": [
            name for name in INDUSTRIES if name not in distinct_values.industry
        ],
        "flags_lacking_a_polarity": [
            name for name in FLAGS if len(distinct_values[name]) < 2
        ],
    }


def classifier_industry_eval(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate each classifier's industry predictions against human labels, counting missing ones as incorrect.

    The labels are exported as JSON Lines and read back for scoring, so the file records exactly what was
    tested. Invalid labels, coverage gaps and all incorrect or missing predictions are stored for review.
    """
    verdicts = read_raw(spark, source_dir, "fit_verdicts")
    warehouse = Warehouse(spark, warehouse_dir)
    labels = get_latest_human_labels(verdicts)
    labels_path = warehouse.deliver(
        "labelled_cases", lambda path: write_json_lines(labels, path)
    )
    exported_labels = read_json_lines(spark, labels_path, labels.schema)
    cases = filter_valid_cases(exported_labels)
    invalid_labels = exported_labels.withColumn(
        "reason", first_matching_label(verdict_error_conditions())
    ).filter(F.isnotnull("reason"))

    predictions, *_ = run_concurrently(
        spark,
        lambda: stage(_join_predictions(cases, verdicts)),
        lambda: warehouse.table("quarantine_labels").replace(invalid_labels),
        lambda: warehouse.report("classifier_industry_eval", find_coverage_gaps(cases)),
    )
    join_keys = ["account_id", "judge"]
    results = _cross_join_judges(cases, verdicts).join(
        predictions.select(*join_keys, "said"), join_keys, "left"
    )
    warehouse.table("classifier_misses").replace(results.filter(~_is_exact_match()))
    return compute_industry_scores(cases, predictions, verdicts)


def _compute_flag_scores(
    cases: DataFrame, predictions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    actual, predicted = F.col("truth"), F.col("claim")
    unpivoted_flags = stack_rows(
        {"name": name, "truth": F.col(name), "claim": F.col(f"said.{name}")}
        for name in FLAGS
    )
    metrics = (
        predictions.select("judge", unpivoted_flags)
        .groupBy("judge", "name")
        .agg(
            F.count("*").alias("cases"),
            safe_divide(F.count_if(actual == predicted), F.count("*")).alias(
                "accuracy"
            ),
            safe_divide(F.count_if(actual & predicted), F.count_if(predicted)).alias(
                "flag_precision"
            ),
            safe_divide(F.count_if(actual & predicted), F.count_if(actual)).alias(
                "flag_recall"
            ),
            F.count_if(predicted & ~actual).alias("over_count"),
            F.count_if(actual & ~predicted).alias("under_count"),
        )
    )
    flags = cases.select(F.explode(F.lit(FLAGS)).alias("name")).distinct()
    scores = (
        _cross_join_judges(flags, verdicts)
        .join(metrics, ["judge", "name"], "left")
        .fillna(0)
    )
    passed = (F.col("accuracy") >= FLAG_GATE).alias("passed")
    return scores.select(
        "judge", F.lit("flag").alias("kind"), *metrics.columns[1:], passed
    )


def _compute_dimension_scores(
    cases: DataFrame, predictions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    dims = F.array_distinct(F.array_compact(null_to_empty_array("dims")))
    exploded_dims = F.explode(
        F.when(F.array_size(dims) > 0, dims).otherwise(F.lit(["(none)"]))
    )
    flag_matches = [
        F.when(F.col("name") == name, _matches_label(name)) for name in FLAGS
    ]
    correct_counts = (
        predictions.withColumn("name", exploded_dims)
        .groupBy("judge", "name")
        .agg(
            F.count_if(F.coalesce(*flag_matches, _matches_label("industry"))).alias(
                "right"
            )
        )
    )
    case_counts = (
        cases.withColumn("name", exploded_dims)
        .groupBy("name")
        .agg(F.count("*").alias("cases"))
    )
    accuracy = F.zeroifnull("right") / F.col("cases")
    return (
        _cross_join_judges(case_counts, verdicts)
        .join(correct_counts, ["judge", "name"], "left")
        .withColumns(
            {
                "kind": F.lit("dim"),
                "accuracy": accuracy,
                "passed": accuracy >= DIMENSION_GATE,
            }
        )
        .drop("right")
    )


def classifier_flag_eval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each classifier on every evidence flag and every dimension targeted by the test cases."""
    verdicts = read_raw(spark, source_dir, "fit_verdicts")
    cases = stage(filter_valid_cases(get_latest_human_labels(verdicts)))
    predictions = stage(_join_predictions(cases, verdicts))
    flag_scores = _compute_flag_scores(cases, predictions, verdicts)
    dimension_scores = _compute_dimension_scores(cases, predictions, verdicts)
    return flag_scores.unionByName(dimension_scores, allowMissingColumns=True)


def build_vote_table(verdicts: DataFrame) -> DataFrame:
    """Return each classifier's most frequent industry per account (ties broken by recency), with agreement metrics."""
    vote_exprs = {
        column: F.when(F.col("judge") == judge, F.col("industry"))
        for column, judge in VOTERS.items()
    }
    votes = (
        verdicts.filter(F.col("judge").isin(*VOTERS.values()) & F.isnotnull("industry"))
        .groupBy("account_id", "judge", "industry")
        .agg(
            F.count_distinct("judged_at").alias("runs"),
            F.max("judged_at").alias("newest"),
        )
        .groupBy("account_id")
        .agg(
            *(
                latest(industry, "runs", "newest").alias(column)
                for column, industry in vote_exprs.items()
            ),
            sum(
                (F.count(industry) > 1).cast("int") for industry in vote_exprs.values()
            ).alias("unstable_judges"),
        )
    )
    vote_a, vote_b, vote_c = map(F.col, VOTERS)
    return votes.withColumns(
        {
            "distinct_votes": F.array_size(
                F.array_distinct(F.array_compact(F.array(vote_a, vote_b, vote_c)))
            ),
            "unanimous": is_true((vote_a == vote_b) & (vote_b == vote_c)),
            "majority": F.when((vote_a == vote_b) | (vote_a == vote_c), vote_a).when(
                vote_b == vote_c, vote_b
            ),
        }
    )


def classifier_vote_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per account, whether the classifiers are unstable across runs or disagree with each other."""
    return build_vote_table(read_raw(spark, source_dir, "fit_verdicts"))
