"""Small examples whose results can be checked by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_transactions,
    request_body,
    make_requests,
    to_tuples,
)
from txnscore.models.preprocessor import Preprocessor
from txnscore.operators.clustering import label_customers
from txnscore.operators.customers import (
    compute_customer_features,
    enrich_with_features,
    compute_signed_amount_features,
)
from txnscore.operators.distributions import box_summaries
from txnscore.operators.labels import attach_labels, select_training_columns
from txnscore.operators.rfm import customer_rfm
from txnscore.operators.statistics import Values, summarize
from txnscore.plans.scoring import build_distinct_request_features
from txnscore.schema import (
    ALL_NUMERIC_FEATURES,
    CUSTOMER_COL,
    LABEL_COL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RFM_COLUMNS,
    TIME_COL,
)
from txnscore.session import create_local_table
from txnscore.sources.locations import read_rows

# Sample transactions for the worked example with ten customers.
LEDGER = """\
TransactionId,CustomerId,TransactionStartTime,Amount,Value,CountryCode,ProviderId,PricingStrategy,\
ProductCategory,ChannelId
101,1,2024-01-01 10:30:00,100,10,US,A,1,Electronics,Online
102,1,2024-01-15 11:00:00,50,5,US,B,2,Books,Store
103,2,2024-02-01 14:15:00,200,20,CA,A,1,Electronics,Online
104,2,2024-02-10 09:00:00,75,7,CA,C,1,Home,Store
105,3,2024-03-01 18:45:00,300,30,MX,B,2,Books,Online
106,4,2024-03-10 22:00:00,10,1,US,A,1,Groceries,Store
107,1,2024-01-05 13:00:00,60,6,US,A,2,Electronics,Online
108,5,2024-04-01 16:30:00,150,15,DE,C,1,Books,Store
109,5,2024-04-05 10:00:00,25,2,DE,A,2,Groceries,Online
110,6,2024-05-01 08:00:00,400,40,FR,B,1,Home,Store
111,7,2024-05-05 11:30:00,80,8,FR,C,2,Electronics,Online
112,7,2024-05-06 14:00:00,120,12,FR,A,1,Electronics,Store
113,8,2024-06-01 17:00:00,5,0.5,GB,B,2,Books,Online
114,8,2024-06-02 09:00:00,15,1.5,GB,C,1,Home,Store
115,9,2024-06-15 10:00:00,250,25,US,A,2,Electronics,Online
116,10,2024-06-20 12:00:00,70,7,CA,B,1,Books,Store
"""


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("ledger") / "ledger.csv"
    path.write_text(LEDGER)
    return read_rows(spark, str(path))


def test_rfm_at_snapshot_date(spark):
    purchases = [
        ("1", "2023-01-01", 100.0),
        ("1", "2023-01-15", 200.0),
        ("2", "2023-02-01", 50.0),
    ]
    df = make_transactions(
        spark,
        *[
            {CUSTOMER_COL: customer_id, TIME_COL: ts, "transaction_value": value}
            for customer_id, ts, value in purchases
        ]
    )
    assert_same_rows(
        customer_rfm(df, "2023-02-10").select(CUSTOMER_COL, *RFM_COLUMNS),
        [("1", 26, 2, 300.0), ("2", 9, 1, 50.0)],
    )


def test_longest_inactive_customer_is_labelled_high_risk(spark):
    rows = [(1, 30, 5, 500), (2, 200, 1, 100), (3, 300, 1, 50)]
    result = label_customers(
        create_local_table(
            spark, rows, "customer_id int, recency int, frequency int, monetary int"
        )
    )
    assert_same_rows(
        result.customers.select(CUSTOMER_COL, "cluster_id", LABEL_COL),
        [(1, 0, 0), (2, 1, 0), (3, 2, 1)],
    )
    assert_same_rows(
        result.profile.select("risk_score"), [(9.0806,), (60.403,), (90.406,)]
    )


def test_labels_propagate_to_transactions_and_training_frame(spark):
    df = make_transactions(
        spark, {CUSTOMER_COL: "1"}, {CUSTOMER_COL: "1"}, {CUSTOMER_COL: "2"}
    )
    labelled_df = attach_labels(
        enrich_with_features(df),
        create_local_table(
            spark, [(1, 0), (2, 1)], "customer_id int, is_high_risk int"
        ),
    )
    assert_same_rows(
        labelled_df.select(CUSTOMER_COL, LABEL_COL), [("1", 0), ("1", 0), ("2", 1)]
    )
    assert select_training_columns(labelled_df, keys=()).columns == [
        *MODEL_FEATURES,
        LABEL_COL,
    ]


def test_ledger_features(ledger):
    customers = sorted(
        compute_customer_features(ledger).collect(),
        key=lambda row: int(row.customer_id),
    )
    assert [row.recency for row in customers] == [
        158,
        132,
        111,
        102,
        77,
        51,
        45,
        19,
        6,
        1,
    ]
    assert customers[0][1:] == pytest.approx((3, 70, 26.457513, 21, 2, 158, 3, 21))
    assert customer_rfm(ledger).first().snapshot_time == datetime(2024, 6, 21, 12)
    enriched_df = enrich_with_features(ledger)
    weekend_ids = sorted(
        int(row.transaction_id)
        for row in enriched_df.filter("is_weekend = 1").collect()
    )
    assert weekend_ids == [104, 106, 111, 113, 114, 115]
    preprocessor = Preprocessor.fit(enriched_df, ALL_NUMERIC_FEATURES)
    assert (preprocessor.width, list(preprocessor.category_counts.values())) == (
        33,
        [2, 3, 4, 2, 6],
    )


def test_ledger_box_plot_stats(ledger):
    amounts = Values(ledger, ["amount"])
    assert to_tuples(box_summaries(amounts, summarize(amounts))) == [
        ("amount", 16, 43.75, 77.5, 162.5, 5.0, 300.0, 0, 1)
    ]


def test_ledger_signed_amount_features_at_day_granularity(ledger):
    truncated_df = ledger.filter("transaction_id <= '113'").withColumn(
        TIME_COL, F.col(TIME_COL).cast("date")
    )
    customers = (
        compute_signed_amount_features(truncated_df).orderBy(CUSTOMER_COL).collect()
    )
    assert [row.recency for row in customers] == [139, 113, 93, 84, 58, 32, 27, 1]
    assert [row.monetary for row in customers] == [210, 275, 300, 10, 175, 400, 200, 5]


def test_single_transaction_request_features(spark):
    body = request_body(
        {"Amount": 1000, "Value": 1000, "TransactionStartTime": "2023-01-15T02:18:49Z"}
    )
    features_df = build_distinct_request_features(make_requests(spark, body)).select(
        *NUMERIC_FEATURES
    )
    assert to_tuples(features_df) == [
        (1000.0, 1000.0, 1, 1000.0, None, 1000.0, 1, 1, 1, 1000.0, 2, 15, 1)
    ]
