"""Sketches and samples against the exact figures, and models against held-out days."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.odd_rows import read_rows
from trayline.plans.claims.queries import (
    approx_claim_ratio_quantiles,
    claim_review_sample,
)
from trayline.plans.models import demand, jobs, queries
from trayline.plans.programme import ProgrammeTables
from trayline.plans.sales import trays
from trayline.plans.sales.queries import approx_menu_item_reach
from trayline.plans.statements import SqlStatementRegistry
from trayline.sources.store import Snapshot

SQL = SqlStatementRegistry()


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(data_dir, statement):
    return pd.DataFrame(fetch_sql_rows(data_dir, SQL[statement]))


def records(table):
    return table.astype(object).itertuples(index=False)


def test_quantiles_lie_within_half_a_percent_of_their_rank(spark, data_dir):
    ratios = defaultdict(list)
    for claim in fetch_sql_rows(data_dir, SQL["audited_claims"]):
        group = (claim["region"], claim["meal_type"])
        if claim["attendance"] > 0 and None not in group:
            ratios[group].append(claim["total_meal_count"] / claim["attendance"])
    result = approx_claim_ratio_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.claim_count for row in result} == {
        k: len(v) for k, v in ratios.items()
    }
    for row in result:
        values = sorted(ratios[row[:2]])
        slack = 0.005 * row.claim_count + 1
        for fraction, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first = bisect_left(values, estimate) + 1
            last = bisect_right(values, estimate)
            assert (
                first <= last
                and first - slack <= fraction * len(values) <= last + slack
            )


def test_reach_is_close_and_ignores_repeated_lines(spark, data_dir):
    headers = {
        row["person_sale_id"]: row for row in read_rows(data_dir, "person_sales")
    }
    sales = defaultdict(list)
    for line in read_rows(data_dir, "person_sales_detail"):
        sale, item = headers.get(line["person_sale_id"]), line["menu_item_id"]
        taken = sale and (line["sale_count"] or 0) > 0
        if taken and None not in (item, sale["sale_date"], sale["buyer_school_id"]):
            sales[item, "all"].append(sale)
            sales[item, f"{sale['sale_date']:%Y-%m}"].append(sale)

    result = approx_menu_item_reach(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in result} == {
        k: len(v) for k, v in sales.items()
    }
    counted = {
        "sales_estimate": "person_sale_id",
        "campuses_estimate": "buyer_school_id",
    }
    for estimate, key in counted.items():
        exact = np.array(
            [len({sale[key] for sale in sales[row[:2]]}) for row in result]
        )
        error = np.abs([row[estimate] for row in result] - exact)
        assert np.mean(error <= np.maximum(2, 0.05 * exact)) >= 0.95
        assert np.all(error <= np.maximum(2, 0.15 * exact))

    tables = ProgrammeTables(spark, data_dir).sales
    doubled = tables.person_sales_detail.union(tables.person_sales_detail).repartition(
        3
    )
    again = trays.estimate_item_reach(tables.person_sales, doubled).collect()
    assert_same_rows(
        again, [(*row[:2], 2 * row.line_count, *row[3:]) for row in result]
    )


def test_review_sample_draws_from_every_stratum(spark, data_dir):
    claims = {
        claim["seq"]: claim for claim in fetch_sql_rows(data_dir, SQL["audited_claims"])
    }
    sizes = Counter((claim["region"], claim["status"]) for claim in claims.values())
    sample = claim_review_sample(spark, data_dir).collect()
    assert Counter(row[1:3] for row in sample) == {
        key: min(25, n) for key, n in sizes.items()
    }
    assert len({row.seq for row in sample}) == len(sample)
    for row in sample:
        assert all(claims[row.seq][name] == row[name] for name in row.__fields__[:-2])
        assert row[-2:] == (sizes[row[1:3]], sizes[row[1:3]] / min(25, sizes[row[1:3]]))


def test_forecast_beats_the_series_mean(spark, medium_dir, output):
    bulk = query_to_pandas(medium_dir, "bulk_extract_rows").query(
        "total_meal_count > 0"
    )
    served = (
        bulk.groupby(list(demand.SERVICE_KEYS))
        .total_meal_count.sum()
        .astype(int)
        .reset_index()
    )
    training = served[served.sale_date < queries.DEMAND_CUTOFF]
    forecast = queries.meal_demand_forecast(spark, medium_dir, output=output).toPandas()
    held_out = served.drop(training.index)
    assert_same_rows(records(forecast.drop(columns="predicted")), records(held_out))

    means = training.groupby(list(demand.SERIES_KEYS)).total_meal_count.mean()
    baseline = forecast.join(means, on=list(demand.SERIES_KEYS)).total_meal_count
    baseline = baseline.fillna(training.total_meal_count.mean())
    baseline_error = (baseline - forecast.meals).abs().mean()
    model_error = (forecast.predicted - forecast.meals).abs().mean(skipna=False)
    assert model_error <= 0.8 * baseline_error
    reported = Snapshot(spark, output).read("accuracy").first()
    assert reported == pytest.approx((len(forecast), model_error, baseline_error))


def test_forecast_ignores_later_counts_and_copes_with_new_schools(
    spark, odd_dir, tmp_path
):
    is_later = F.col("sale_date") >= queries.DEMAND_CUTOFF
    unseen = F.when(is_later & (F.col("sale_id") % 2 == 0), "Unseen")
    served = demand.services(ProgrammeTables(spark, odd_dir).sales).withColumns(
        {name: F.coalesce(unseen, name) for name in ("campus", "menu_item")}
    )
    altered = served.withColumn("meals", F.when(is_later, 1).otherwise(F.col("meals")))
    one, other = (
        jobs.forecast_demand(rows, queries.DEMAND_CUTOFF, str(tmp_path))
        .drop("meals")
        .collect()
        for rows in (served, altered)
    )
    assert_same_rows(one, other)
    assert any(row.campus == "Unseen" for row in one)
    assert all(0 <= row.predicted < np.inf for row in one)


def test_absence_estimates_beat_the_overall_rate(spark, medium_dir, output):
    days = query_to_pandas(medium_dir, "school_day_attendance").query("membership > 0")
    sound = days.query("0 <= absences <= membership")
    training = sound[sound.att_date < queries.ABSENCE_CUTOFF]
    result = queries.absence_imputation(spark, medium_dir, output=output).toPandas()
    held_out = result[result.held_out]
    assert len(held_out) == len(sound) - len(training)
    assert len(result) - len(held_out) == days.absences.isna().sum()

    baseline = held_out.membership * training.absences.sum() / training.membership.sum()
    guesses = (held_out.estimated_absences, baseline)
    errors = [(guess - held_out.absences).abs().mean() for guess in guesses]
    assert errors[0] <= 0.5 * errors[1]
    assert Snapshot(spark, output).read("accuracy").first()[1:] == pytest.approx(errors)


def test_absence_estimates_are_in_range_and_ignore_held_out_days(
    spark, odd_dir, tmp_path
):
    days = ProgrammeTables(spark, odd_dir).school_days
    cutoff = queries.ABSENCE_CUTOFF
    flipped = F.when(F.col("att_date") >= cutoff, F.col("attendance")).otherwise(
        F.col("absences")
    )
    one, other = (
        jobs.impute_absences(rows, cutoff, str(tmp_path)).drop("absences").collect()
        for rows in (days, days.withColumn("absences", flipped))
    )
    assert_same_rows(one, other)
    assert all(0 <= row.estimated_absences <= row.membership for row in one)


def test_risk_ranks_the_weeks_with_issues_higher(spark, large_dir, output):
    weeks = queries.over_claim_risk(spark, large_dir, output=output).toPandas()
    bad, good = (
        weeks.risk[weeks.had_issue == outcome].to_numpy() for outcome in (True, False)
    )
    area = (np.sign(bad[:, None] - good[None, :]).mean() + 1) / 2
    assert area >= 0.75
    assert Snapshot(spark, output).read("accuracy").first()[0] == pytest.approx(area)


def test_models_also_hold_on_a_split_wholly_before_their_cutoff(
    spark, large_dir, tmp_path
):
    data = ProgrammeTables(spark, large_dir)
    earlier = timedelta(weeks=2)

    def accuracy(job, rows, day, cutoff):
        output = str(tmp_path / job.__name__)
        job(rows.where(F.col(day) < cutoff), cutoff - earlier, output)
        return Snapshot(spark, output).read("accuracy").first()

    services = demand.services(data.sales)
    forecast = accuracy(
        jobs.forecast_demand, services, "sale_date", queries.DEMAND_CUTOFF
    )
    absences = accuracy(
        jobs.impute_absences, data.school_days, "att_date", queries.ABSENCE_CUTOFF
    )
    (area,) = accuracy(
        jobs.score_risk, data.audited_claims, "sale_date", queries.RISK_CUTOFF
    )
    assert (
        forecast[1] <= 0.95 * forecast[2]
        and absences[1] <= 0.75 * absences[2]
        and area >= 0.7
    )


def test_risk_of_a_week_ignores_that_week_and_later_ones(spark, data_dir, tmp_path):
    audited = ProgrammeTables(spark, data_dir).audited_claims
    cutoff = queries.RISK_CUTOFF
    is_later = F.col("sale_date") >= "2024-04-29"
    inflated = F.when(is_later, 10**6).otherwise(F.col("total_meal_count"))
    one, other = (
        jobs.score_risk(rows, cutoff, str(tmp_path))
        for rows in (audited, audited.withColumn("total_meal_count", inflated))
    )
    known = (
        rows.where("week_monday <= '2024-04-29'").drop("had_issue")
        for rows in (one, other)
    )
    assert_same_rows(*(rows.collect() for rows in known))

    outcomes = f"""
        SELECT school_name, date_trunc('week', sale_date)::DATE, bool_or(status = 'over')
        FROM ({SQL["audited_claims"]}) WHERE sale_date >= '{cutoff}' GROUP BY ALL"""
    expected = [row.values() for row in fetch_sql_rows(data_dir, outcomes)]
    assert_same_rows(one.where("risk BETWEEN 0 AND 1").drop("risk").collect(), expected)


def test_segments_are_tight_and_stored(spark, data_dir, output):
    claims = query_to_pandas(data_dir, "audited_claims").query("attendance > 0")
    days = claims.groupby(["school_name", "meal_type", "sale_date"])
    daily = (days.total_meal_count.sum() / days.attendance.max()).clip(0, 1)
    rates = (
        daily.groupby(level=[0, 1]).mean().unstack()[["Breakfast", "Lunch"]].dropna()
    )
    schools = queries.school_segments(spark, data_dir, output=output).toPandas()
    assert_same_rows(
        records(schools.drop(columns="segment")), records(rates.reset_index())
    )

    points = schools[["breakfast_rate", "lunch_rate"]]
    centres = points.groupby(schools.segment).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert list(centres.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == schools.segment) >= 0.95
    within = distances[schools.index, schools.segment].sum()
    assert within <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    expected = centres.assign(size=schools.segment.value_counts()).reset_index()
    assert_same_rows(
        Snapshot(spark, output).read("segments").collect(), records(expected)
    )
