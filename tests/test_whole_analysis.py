"""End-to-end tests for the workbook-to-model pipeline and per-market training."""

from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    generate_order_lines,
    to_sorted_rows,
    run_sql,
    write_rows,
)
from tests.workbook_builder import HEADER, workbook
from tiercast.jobs.training import analyse_workbooks, train_market_models
from tiercast.models.bundle import GroupModels
from tiercast.models.catalogue import MAIN_MODEL, MODELS, SAVED_MODEL
from tiercast.plans import lifetime_value_sql
from tiercast.plans.inputs import FEATURE_PERIOD, HOME_MARKET, LABEL_PERIOD, table_path
from tiercast.sources.schemas import ORDER_WORKBOOKS


def test_analyse_workbooks_end_to_end(spark, tmp_path):
    lines = generate_order_lines(3000)
    sheet_rows = [
        [
            value.isoformat() if isinstance(value, datetime) else value
            for value in line[:7]
        ]
        for line in lines
    ]
    uploads = [
        (1, "spring", datetime(2018, 7, 1), workbook([HEADER, *sheet_rows[:2000]])),
        (2, "spring", datetime(2018, 7, 2), workbook([HEADER, *sheet_rows[:1500]])),
        (3, "autumn", datetime(2019, 1, 1), workbook([HEADER, *sheet_rows[1500:]])),
        (4, "autumn", datetime(2019, 1, 2), b""),
    ]
    source = write_rows(tmp_path / "uploads.parquet", uploads, ORDER_WORKBOOKS)
    predicted = analyse_workbooks(
        spark, source, str(tmp_path), LABEL_PERIOD, HOME_MARKET
    )

    def read_table(table):
        return spark.read.parquet(str(tmp_path / table))

    write_rows(tmp_path / "order_lines.parquet", lines)
    expected = run_sql(str(tmp_path), lifetime_value_sql.LTV_TRAINING_SET_BY_ORDER)
    assert_same_rows(predicted.select(expected.column_names), expected)
    assert to_sorted_rows(read_table("quarantine")) == [
        (4, "autumn", None, "unreadable")
    ]

    scores = {
        (row.model_name, row.data_split): row.score
        for row in read_table("scores").collect()
    }
    assert scores.keys() == {
        (name, split) for name in MODELS for split in ("train", "test")
    }
    assert scores[SAVED_MODEL, "train"] > 0.85
    accuracy_df = (
        predicted.selectExpr("data_split", "int(prediction = ltv_cluster)")
        .groupBy("data_split")
        .avg()
    )
    assert_same_rows(
        accuracy_df,
        [(split, scores[SAVED_MODEL, split]) for split in ("train", "test")],
    )
    reported_accuracy = (
        read_table("test_report").where("entry = 'accuracy'").first().f1_score
    )
    assert reported_accuracy == pytest.approx(scores[MAIN_MODEL, "test"])


def test_saves_model_and_centres_per_market(spark, small_tables, tmp_path):
    source = table_path(small_tables)
    predicted = train_market_models(
        spark, source, str(tmp_path), "customer_id", LABEL_PERIOD, FEATURE_PERIOD
    )
    _, models, centres, _ = GroupModels.load(spark, str(tmp_path))
    train_df = predicted.where("data_split = 'train'")
    assert_same_rows(
        models.select("market", "train_rows"), train_df.groupBy("market").count()
    )
    assert_same_rows(
        centres.select("market").distinct(), train_df.select("market").distinct()
    )
    for _, market in predicted.toPandas().groupby("market"):
        train_labels = market["ltv_cluster"][market["data_split"] == "train"]
        assert (
            market["prediction"].isin(train_labels)
            if len(train_labels)
            else market["prediction"].isna()
        ).all()
