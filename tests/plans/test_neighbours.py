from collections import Counter, defaultdict

import pandas as pd
import pytest

from tallyhouse import jobs
from tallyhouse.plans.accounts.recommendations import FEATURES
from tallyhouse.plans.metrics.measures import INVOICE_MEASURES
from tests.brute_force import find_exact_neighbours
from tests.support import collect_dicts, run_sql, collect_tuples


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_embedding_neighbours_meet_recall_target(spark, data_dir, scale):
    source = str(data_dir / scale)
    vectors = {
        row["vec_id"]: row["embedding"] for row in run_sql(source, "FROM embeddings")
    }
    actual = collect_tuples(
        jobs.nearest_vector_join(spark, source),
        "vec_id",
        "neighbour_rank",
        "neighbour_id",
        "similarity",
    )
    ground_truth = find_exact_neighbours(vectors, 10, 0.35)
    true_positives = {
        (vec_id, neighbour_id): similarity
        for vec_id, _, neighbour_id, similarity in actual
        if (vec_id, neighbour_id) in ground_truth
    }
    assert len(true_positives) >= 0.9 * len(ground_truth) and list(true_positives) == [
        pair for pair in ground_truth if pair in true_positives
    ]
    assert true_positives == pytest.approx(
        {pair: ground_truth[pair] for pair in true_positives}
    )


@pytest.mark.parametrize("awkward", [False, True], ids=["sample", "awkward"])
def test_recommendations_are_based_on_most_similar_accounts(
    spark, data_dir, awkward_dir, awkward
):
    source = awkward_dir if awkward else str(data_dir / "sf0.01")
    metrics = pd.DataFrame(run_sql(source, "FROM account_metrics_rebuild")).set_index(
        "account_id"
    )
    measures = metrics[INVOICE_MEASURES].astype(float)
    vectors = (
        ((measures - measures.mean()) / measures.std(ddof=0))
        .fillna(0)
        .T.to_dict("list")
    )
    similarities = find_exact_neighbours(vectors, len(vectors), -1.0)
    features_by_account = defaultdict(set)
    for event in run_sql(
        source, "SELECT DISTINCT account_id, event_type FROM product_events"
    ):
        features_by_account[event["account_id"]] |= {event["event_type"]} & set(
            FEATURES
        )
    late_payment_accounts = {
        row["account_id"]
        for row in run_sql(source, "FROM payment_delays WHERE avg_payment_delay > 14")
    }

    recommendations = collect_dicts(jobs.similar_account_recommendations(spark, source))
    assert sorted(row["account_id"] for row in recommendations) == sorted(vectors)
    top_k_hits = []
    for account, neighbours, recommended, ask_upfront in (
        row.values() for row in recommendations
    ):
        top_similarities = sorted(
            (similarities[account, other] for other in vectors if other != account),
            reverse=True,
        )[:10]
        neighbour_similarities = [
            similarities[account, neighbour] for neighbour in neighbours
        ]
        assert len(neighbour_similarities) == len(
            top_similarities
        ) and neighbour_similarities == pytest.approx(
            sorted(neighbour_similarities, reverse=True)
        )
        top_k_hits += [
            similarity >= top_similarities[-1] - 1e-9
            for similarity in neighbour_similarities
        ]
        feature_counts = Counter(
            feature
            for neighbour in neighbours
            for feature in features_by_account[neighbour[:25]]
            - features_by_account[account[:25]]
        )
        assert recommended == sorted(
            feature for feature, user_count in feature_counts.items() if user_count >= 3
        )
        assert ask_upfront == (account in late_payment_accounts)
    assert sum(top_k_hits) >= 0.9 * len(top_k_hits)
