"""Test sketches against exact results and models against holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from ledgerloom.models.segments import compute_spending_segments
from ledgerloom.models.spending import predict_monthly_spending
from ledgerloom.models.subcategories import suggest_subcategories
from ledgerloom.operators.estimates import QUANTILES
from ledgerloom.operators.spending import expense_rows
from ledgerloom.queries import estimates
from ledgerloom.queries.common_sql import build_report_ctes
from ledgerloom.queries.defaults import HOLDOUT_START
from ledgerloom.sources.table_folder import TableFolder
from tests.support import connect, day, create_df, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory):
    """Write enough distinct payments in one subcategory and year to make every sketch compress."""
    rng = Random(11)
    transaction_ids = range(60_000)

    def generate_description():
        rare = f"Shop {rng.randrange(10**6)}"
        common = f"CAFÉ {rng.paretovariate(1):.0f}"
        return rng.choice([rare, common])

    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        subcategories=[(11, "Rent", 1)],
        ledger_transactions=[
            (
                1,
                n,
                f"2024-0{1 + n % 2}-15",
                None,
                11,
                generate_description(),
                "EUR",
                "never",
                None,
                "feed",
            )
            for n in transaction_ids
        ],
        ledger_items=[
            (1, n, 0, rng.randrange(50_000), 1, Decimal(rng.randrange(10**18)) / 100)
            for n in transaction_ids
        ],
    )


@pytest.fixture(params=["odd_folder", "crowded_folder"])
def sketched(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd_folder", "sample_folder"])
def modelled(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sketched):
    exact = connect(sketched).sql(f"""WITH {build_report_ctes()}
        SELECT subcategory_id, report_year, list(base_amount ORDER BY base_amount)
        FROM expense_rows WHERE base_amount IS NOT NULL GROUP BY ALL""")
    amounts_by_group = {
        (subcategory, year): values for subcategory, year, values in exact.fetchall()
    }
    result_rows = estimates.approx_expense_quantiles(spark, sketched).collect()
    assert sorted(row[:2] for row in result_rows) == sorted(amounts_by_group)
    for row in result_rows:
        values = amounts_by_group[row[:2]]
        assert row.payment_count == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_payer_estimates_are_within_five_percent(spark, sketched):
    exact = connect(sketched).sql(
        """SELECT period, count(*), count(DISTINCT user_id) FROM (
            SELECT user_id,
                   unnest([strftime(txn_date, '%Y-%m'), strftime(txn_date, '%Y'), 'all']) AS period
            FROM ledger_items JOIN ledger_transactions USING (ledger_id, transaction_id)
            WHERE amount > 0 AND user_id IS NOT NULL AND origin = 'feed')
        GROUP BY period ORDER BY period"""
    )
    result_rows = collect_sorted_rows(estimates.approx_active_payers(spark, sketched))
    for estimated, expected in zip(result_rows, exact.fetchall(), strict=True):
        assert estimated[:2] == expected[:2]
        assert estimated[2] == pytest.approx(expected[2], rel=0.05)


def test_frequent_descriptions_match_exact_counts(spark, sketched):
    exact = connect(sketched).sql(
        """SELECT lower(trim(description, ' ')) AS wording, count(*) AS n FROM ledger_transactions
        WHERE origin = 'feed' AND wording <> '' GROUP BY wording
        QUALIFY n >= 0.0015 * sum(n) OVER ()"""
    )
    result_rows = collect_sorted_rows(
        estimates.approx_frequent_descriptions(spark, sketched)
    )
    assert result_rows and result_rows == sorted(exact.fetchall())


def test_suggestions_are_at_least_as_accurate_as_lookup_baseline(spark, modelled):
    descriptions = connect(modelled).sql(
        """SELECT ledger_id, transaction_id, lower(trim(coalesce(description, ''), ' ')) AS wording
        FROM ledger_transactions WHERE origin = 'feed'"""
    )
    result_pdf = estimates.suggest_subcategories(spark, modelled).toPandas()
    result_pdf = result_pdf.merge(
        descriptions.to_arrow_table().to_pandas(), how="outer", validate="1:1"
    )
    train = result_pdf[result_pdf.data_split == "train"]
    test = result_pdf[result_pdf.data_split == "test"]

    assert result_pdf.suggested_id.isin(train.label).all()
    assert result_pdf.groupby("wording").suggested_id.nunique().eq(1).all()
    majority_labels = train.groupby("wording").label.agg(
        lambda labels: labels.mode().min()
    )
    baseline_labels = test.wording.map(majority_labels).fillna(train.label.mode().min())
    assert (test.suggested_id == test.label).mean() >= (
        baseline_labels == test.label
    ).mean()


def test_unseen_descriptions_are_classified_by_tokens_without_label_leakage(spark):
    samples = [("2024-01-01", "Train to Ulm", 1)] * 3 + [
        ("2024-01-01", "Pizza at home", 2)
    ] * 2
    samples += [
        ("2024-09-01", " PIZZA, late ", 3),
        ("2024-09-01", None, 3),
        ("2024-01-01", "#1", 77),
    ]
    transactions_df = create_df(
        spark,
        "ledger_transactions",
        [
            (
                1,
                transaction_id,
                txn_date,
                None,
                label,
                description,
                "EUR",
                "never",
                None,
                "feed",
            )
            for transaction_id, (txn_date, description, label) in enumerate(samples)
        ],
    )
    subcategories_df = create_df(spark, "subcategories", [(1,), (2,), (3,)])
    result_df = suggest_subcategories(transactions_df, subcategories_df, HOLDOUT_START)
    assert collect_sorted_rows(
        result_df.where("transaction_id >= 5").drop("ledger_id")
    ) == [
        (5, "test", 3, 2),
        (6, "test", 3, 1),
        (7, "unlabelled", None, 1),
    ]
    untrained_df = suggest_subcategories(
        transactions_df, subcategories_df, day("2020-01-01")
    )
    assert collect_sorted_rows(untrained_df, "suggested_id") == [(None,)] * len(samples)


def test_token_from_one_distinct_description_predicts_label_in_large_vocabulary(spark):
    rare_tokens = ["".join(letters) for letters in product("abcdfghijk", repeat=5)][
        :70_000
    ]
    samples = [(f"{token} {n}", 1) for token in rare_tokens for n in (1, 2)] + [
        ("rent", 2)
    ] * 5000
    rows = [
        (
            1,
            transaction_id,
            "2024-01-01",
            None,
            label,
            description,
            "EUR",
            "never",
            None,
            "feed",
        )
        for transaction_id, (description, label) in enumerate(
            [*samples, ("rent 42", None)]
        )
    ]
    subcategories_df = create_df(spark, "subcategories", [(1,), (2,)])
    transactions_df = create_df(spark, "ledger_transactions", rows)
    result_df = suggest_subcategories(transactions_df, subcategories_df, HOLDOUT_START)
    assert collect_sorted_rows(result_df.where("label IS NULL"), "suggested_id") == [
        (2,)
    ]


def test_old_training_months_affect_predictions(spark):
    def collect_predictions(old_amounts):
        old_rows = [
            (1, f"2019-{month:02}-01", amount)
            for month, amount in enumerate(old_amounts, 1)
        ]
        recent_rows = [(2, f"2024-{month:02}-01", 100) for month in range(1, 9)]
        schema = "ledger_id bigint, txn_date date, amount_eur decimal(18,2)"
        result_df = predict_monthly_spending(
            create_df(spark, schema, old_rows + recent_rows), HOLDOUT_START
        )
        return collect_sorted_rows(
            result_df.where("ledger_id = 2"), "report_month", "predicted"
        )

    assert collect_predictions([500] * 12) != collect_predictions(
        [2**month for month in range(12)]
    )


def test_spending_model_beats_moving_average_and_constant_baselines(
    spark, sample_folder
):
    result_pdf = estimates.predict_monthly_spending(spark, sample_folder).toPandas()
    actual = result_pdf.actual.astype(float)
    model_mae = (actual - result_pdf.predicted).abs().mean()
    assert len(result_pdf) >= 500
    assert model_mae < (actual - result_pdf.baseline).abs().mean()
    assert model_mae < (actual - actual.median()).abs().mean()


def test_predictions_report_correct_actuals_and_do_not_leak_future_data(
    spark, odd_folder
):
    exact = (
        connect(odd_folder)
        .sql(f"""WITH {build_report_ctes()}
        SELECT ledger_id, report_month, sum(worth) FROM expense_rows GROUP BY ALL""")
        .fetchall()
    )
    monthly_totals = Counter(
        {(ledger_id, pd.Period(month)): amount for ledger_id, month, amount in exact}
    )
    tables = TableFolder(spark, odd_folder)
    expenses_df = expense_rows(tables.books(), tables["subcategories"])
    result_df = predict_monthly_spending(expenses_df, HOLDOUT_START)

    ledgers_with_history = {
        ledger_id for ledger_id, month in monthly_totals if month < pd.Period("2024-09")
    }
    rows = result_df.collect()
    assert Counter(row.ledger_id for row in rows) == dict.fromkeys(
        ledgers_with_history, 6
    )
    for ledger_id, month, actual, baseline, predicted in rows:
        trailing_total = sum(
            monthly_totals[ledger_id, pd.Period(month) - lag] for lag in (1, 2, 3)
        )
        assert actual == monthly_totals[ledger_id, pd.Period(month)]
        assert baseline == pytest.approx(float(trailing_total) / 3)
        assert 0 <= predicted < np.inf

    truncated_df = predict_monthly_spending(
        expenses_df.where("txn_date < '2024-11-01'"), HOLDOUT_START
    )
    columns = ["ledger_id", "report_month", "predicted"]
    month_filter = "report_month <= '2024-11'"
    assert collect_sorted_rows(
        truncated_df.where(month_filter), *columns
    ) == collect_sorted_rows(result_df.where(month_filter), *columns)


def test_ledgers_are_assigned_to_nearest_segment_centroid(spark, modelled):
    exact = connect(modelled).sql(f"""WITH {build_report_ctes()}
        SELECT ledger_id, coalesce(category_id, -1) AS category, CAST(sum(worth) AS DOUBLE) AS spent
        FROM expense_rows GROUP BY ALL""").to_arrow_table()
    category_totals = (
        exact.to_pandas().pivot(index="ledger_id", columns="category").fillna(0)
    )
    totals = category_totals.sum(axis=1)
    profiles = category_totals.div(totals, axis=0)[totals > 0]
    segments_df = estimates.spending_segments(spark, modelled)
    result_pdf = segments_df.toPandas().set_index("ledger_id").sort_index()

    assert list(result_pdf.index) == list(profiles.index)
    assert np.allclose(result_pdf.total_spending.astype(float), totals[totals > 0])
    assert set(result_pdf.segment_no) == set(range(5))
    centroids = profiles.groupby(result_pdf.segment_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result_pdf.distance,
        distances[range(len(result_pdf)), result_pdf.segment_no],
        atol=1e-9,
    )
    assert (result_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95


@pytest.mark.parametrize("profile_count", [1, 3, 5])
def test_each_distinct_spending_profile_gets_one_segment(spark, profile_count):
    rents = [1] * 200 + [2, 3, 4, 900][: profile_count - 1]
    rows = [
        (ledger_id, category_id, Decimal(amount * (ledger_id + 1)) / 10)
        for ledger_id, rent in enumerate(rents)
        for category_id, amount in ((1, rent), (None, 2))
    ]
    expenses_df = create_df(
        spark, "ledger_id bigint, category_id bigint, amount_eur decimal(18,2)", rows
    )
    subcategories_df = create_df(
        spark, "subcategories", [(11, "Rent", 1), (12, "Loose", None)]
    )
    result_df = compute_spending_segments(expenses_df, subcategories_df)
    segment_count, max_distance = result_df.agg(
        count_distinct("segment_no"), F.max("distance")
    ).first()
    assert segment_count == profile_count
    assert max_distance < 1e-12
