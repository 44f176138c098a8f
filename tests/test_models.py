"""Test iterative, model-based and approximate jobs against brute-force references or held-out data."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from statistics import mean, median

import numpy as np
import pytest

from cropledger import datasets
from cropledger.jobs import (
    elasticities,
    forecasts,
    gaps,
    names,
    profiling,
    recognition,
    revisions,
    supply,
    trade,
)
from tests.support.compare import DuckDbReference, assert_same_rows
from tests.support.files import write_archive
from tests.support.naive import components, edit_distance


def _group_by_key(rows: list[tuple], key_length: int) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[:key_length]].append(row[key_length:])
    return groups


def _query_facts(
    input_dir: str, where: str = "true", term: str = "facts"
) -> list[tuple]:
    """Rows of publisher, release, dataset, section, country, year and amount."""
    return DuckDbReference(input_dir).rows(f"FROM {term} WHERE {where}", uses=term)


def _log_error(rows: list, column: str) -> float:
    return mean(abs(math.log(row[column] / row.actual)) for row in rows if row.actual)


def _with_altered_years(
    archive, output_dir: Path, dataset: str | None, year_filter
) -> str:
    """Write a copy of the archive with the figures for the selected years set to 1234."""
    rows = archive.tables["report_rows"]
    headers = {row[:4]: row[5] for row in rows if row[4] == 4}

    def alter_row(row: tuple) -> tuple:
        years = [(period or "")[:4] for period in headers.get(row[:4], [])]
        target_cols = {
            i
            for i, year in enumerate(years)
            if year.isdigit() and year_filter(int(year))
        }
        cells = ["1234" if i in target_cols else cell for i, cell in enumerate(row[5])]
        return (
            (*row[:5], cells, row[6])
            if row[4] > 4 and dataset in (None, row[2])
            else row
        )

    return write_archive(
        output_dir, **archive.tables | {"report_rows": list(map(alter_row, rows))[::-1]}
    )


def test_proportional_gap_fill(spark, tables_dir):
    expected = []
    for report, facts in _group_by_key(_query_facts(tables_dir), 3).items():
        positive = [(fact[:2], fact[2], fact[3]) for fact in facts if fact[3] > 0]
        by_series = _group_by_key(positive, 1)
        by_year = _group_by_key(
            [(year, series, amount) for series, year, amount in positive], 1
        )

        def fit_factors(groups, fixed_factors):
            return {
                key: sum(amount for _, amount in cells)
                / sum(fixed_factors[other_key] for other_key, _ in cells)
                for (key,), cells in groups.items()
            }

        year_factors = defaultdict(lambda: 1.0)
        for _ in range(20):
            series_factors = fit_factors(by_series, year_factors)
            year_factors = fit_factors(by_year, series_factors)
        reported = {fact[:3] for fact in facts}
        expected += [
            (*report, *series, year, series_factor * year_factor)
            for series, series_factor in series_factors.items()
            for year, year_factor in year_factors.items()
            if (*series, year) not in reported
        ]
    assert_same_rows(gaps.proportional_gap_fill(spark, tables_dir), expected)


def test_publisher_reliability(spark, tables_dir):
    latest = _query_facts(tables_dir, "amount > 0", "latest_facts")
    claims_by_item = _group_by_key(
        [(*fact[2:6], fact[0], math.log(fact[6])) for fact in latest], 4
    )
    weights = defaultdict(lambda: 1.0)
    for _ in range(10):
        squared_errors = defaultdict(list)
        for claims in (claims for claims in claims_by_item.values() if len(claims) > 1):
            consensus = sum(weights[source] * x for source, x in claims) / sum(
                weights[source] for source, _ in claims
            )
            for source, x in claims:
                squared_errors[source].append((x - consensus) ** 2)
        weights = {
            source: 1 / (sum(errors) / len(errors) + 0.0001)
            for source, errors in squared_errors.items()
        }
    expected = [
        (source, len(squared_errors[source]), w, w / sum(weights.values()))
        for source, w in weights.items()
    ]
    assert_same_rows(revisions.publisher_reliability(spark, tables_dir), expected)


def test_location_tree_rollup(spark, tables_dir):
    db = DuckDbReference(tables_dir)
    rows = db.rows(
        "SELECT time_year, loc_id, parent_id, location_name FROM population_rows ORDER BY 2 DESC"
    )
    nodes = {(year, loc_id): (parent, name) for year, loc_id, parent, name in rows}
    location_ids = {(year, name): loc_id for year, loc_id, _, name in rows}
    aliases = dict(
        db.rows(
            "SELECT country, country_pop FROM country_aliases WHERE alias_set = 'producer'"
        )
    )
    amounts = defaultdict(list)
    exports = _query_facts(
        tables_dir, f"dataset = '{datasets.CALENDAR_EXPORTS}'", "latest_facts"
    )
    for publisher, *_, country, year, amount in exports:
        node_id = location_ids.get((year, aliases.get(country, country)))
        visited = set()
        while (year, node_id) in nodes and node_id not in visited:
            visited.add(node_id)
            amounts[publisher, year, node_id, nodes[year, node_id][1]].append(amount)
            node_id = nodes[year, node_id][0]
    expected = [(*key, len(values), sum(values)) for key, values in amounts.items()]
    assert_same_rows(trade.location_tree_rollup(spark, tables_dir), expected)


def test_country_name_clusters(spark, tables_dir):
    aliases = DuckDbReference(tables_dir).rows(
        "SELECT country, country_pop FROM country_aliases"
    )
    counts = Counter(fact[4] for fact in _query_facts(tables_dir))
    spellings = sorted({*counts, *(name for pair in aliases for name in pair)})
    footnote_suffixes = tuple(f" {digit}" for digit in range(10))
    normalized = {
        name: (name[:-2] if name.endswith(footnote_suffixes) else name).lower()
        for name in spellings
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(spellings, 2)
        if abs(len(normalized[a]) - len(normalized[b])) <= 1
        and edit_distance(normalized[a], normalized[b]) <= 1
    ]
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for name, cluster in components(spellings, aliases + similar_pairs).items()
    ]
    assert_same_rows(names.country_name_clusters(spark, tables_dir), expected)


def test_import_demand_model_matches_ols_with_country_dummies(spark, tables_dir):
    observations = DuckDbReference(tables_dir).rows(
        """SELECT publisher_id, release_id, country, ln(retail_dollars_per_lb), calendar_year, ln(amount)
           FROM (SELECT *, period_year AS calendar_year FROM facts)
           JOIN retail_prices USING (publisher_id, release_id, country, calendar_year)
           WHERE dataset = 'imports' AND amount > 0""",
        uses="facts, retail_prices",
    )
    expected = []
    for release, rows in _group_by_key(observations, 2).items():
        countries = sorted({row[0] for row in rows})
        design = [
            [price, year - 2000, *[country == c for c in countries]]
            for country, price, year, _ in rows
        ]
        coefficients, *_ = np.linalg.lstsq(
            np.array(design, float), [row[3] for row in rows]
        )
        if len(rows) >= 30:
            expected.append(
                (*release, len(rows), len(countries), *map(float, coefficients[:2]))
            )
    assert expected
    assert_same_rows(elasticities.import_demand_model(spark, tables_dir), expected)


def test_demand_smoothing_forecast(spark, tables_dir):
    expected = []
    for series, points in _group_by_key(
        _query_facts(tables_dir, f"dataset IN {forecasts.DEMAND_DATASETS}"), 5
    ).items():
        fits = []
        for alpha in (tenths / 10 for tenths in range(1, 11)):
            level, sse = points[0][1], 0.0
            for _, amount in points[1:]:
                sse += (amount - level) ** 2
                level += alpha * (amount - level)
            fits.append((sse, alpha, level))
        sse, alpha, level = next(
            fit for fit in fits if fit[0] <= 1.000000001 * min(fits)[0]
        )
        if len(points) >= 6:
            rmse = math.sqrt(sse / (len(points) - 1))
            expected.append(
                (*series, len(points), alpha, rmse, points[-1][0] + 1, level)
            )
    assert_same_rows(forecasts.demand_smoothing_forecast(spark, tables_dir), expected)


def test_production_forecast_covers_all_series_with_enough_history(spark, tables_dir):
    latest = _query_facts(
        tables_dir, f"dataset = '{datasets.PRODUCTION}' AND amount > 0", "latest_facts"
    )
    expected = []
    for series, points in _group_by_key(
        [(fact[0], *fact[3:]) for fact in latest], 3
    ).items():
        history = [amount for year, amount in points if year <= 2003]
        if len(history) >= 6:
            expected += [
                (*series, year, history[-1], dict(points).get(year))
                for year in (2004, 2005, 2006)
            ]
    rows = forecasts.production_forecast(spark, tables_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 < row.forecast < math.inf for row in rows)


def test_production_forecast_beats_naive_baseline(spark, sample_dir):
    rows = forecasts.production_forecast(spark, sample_dir).collect()
    assert _log_error(rows, "forecast") <= 0.9 * _log_error(rows, "baseline")


def test_production_forecast_does_not_leak_holdout_years(spark, awkward, tmp_path):
    altered_dir = _with_altered_years(awkward, tmp_path, None, lambda year: year > 2003)
    before, after = (
        sorted(forecasts.production_forecast(spark, input_dir).drop("actual").collect())
        for input_dir in (awkward.folder, altered_dir)
    )
    assert before and before == after


def test_imputed_prices_cover_missing_and_holdout_years(spark, tables_dir):
    db = DuckDbReference(tables_dir)
    benchmarks = _group_by_key(db.rows("FROM annual_prices", uses="annual_prices"), 3)
    prices = db.rows(
        """SELECT publisher_id, release_id, section, country, indicator_name, calendar_year, amount
           FROM grower_facts WHERE amount > 0""",
        uses="grower_facts",
    )
    expected = []
    for (*series, indicator), points in _group_by_key(prices, 5).items():
        training = {year: math.log(amount) for year, amount in points if year % 5}
        expected += [
            (
                *series,
                year,
                indicator,
                dict(points).get(year),
                math.exp(mean(training.values())),
            )
            for year, _ in benchmarks[(*series[:2], indicator)]
            if len(training) >= 4 and year not in training
        ]
    rows = elasticities.impute_grower_prices(spark, tables_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 < row.estimate < math.inf for row in rows)


def test_imputed_prices_beat_series_mean_baseline(spark, sample_dir):
    rows = elasticities.impute_grower_prices(spark, sample_dir).collect()
    assert _log_error(rows, "estimate") <= 0.8 * _log_error(rows, "baseline")


def test_imputed_prices_do_not_leak_holdout_years(spark, awkward, tmp_path):
    altered_dir = _with_altered_years(
        awkward, tmp_path, datasets.GROWER_PRICES, lambda year: year % 5 == 0
    )
    before, after = (
        sorted(
            elasticities.impute_grower_prices(spark, input_dir)
            .drop("actual", "baseline")
            .collect()
        )
        for input_dir in (awkward.folder, altered_dir)
    )
    assert before and before == after


def test_producer_segments_are_compact_and_deterministic(spark, sample_dir):
    flows = (datasets.PRODUCTION, datasets.CONSUMPTION, datasets.CROP_EXPORTS)
    latest = _query_facts(
        sample_dir, f"dataset IN {flows} AND amount > 0", "latest_facts"
    )
    expected = []
    for producer, facts in _group_by_key(
        [(fact[0], fact[4], fact[2], fact[6]) for fact in latest], 2
    ).items():
        if {dataset for dataset, _ in facts} == set(flows):
            production, consumption, exports = (
                median(x for dataset, x in facts if dataset == flow) for flow in flows
            )
            expected.append(
                (
                    *producer,
                    *map(
                        math.log,
                        (production, consumption / production, exports / production),
                    ),
                )
            )

    rows = sorted(supply.producer_segments(spark, sample_dir).collect())

    assert_same_rows([row[:-1] for row in rows], expected)
    points = np.array([row[2:5] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert rows == sorted(supply.producer_segments(spark, sample_dir).collect())


def test_classifier_generalizes_to_unseen_workbooks(spark, sample_dir):
    rows = recognition.sheet_dataset_classifier(spark, sample_dir).collect()
    labels = {
        name
        for (name,) in DuckDbReference(sample_dir).rows(
            "SELECT DISTINCT dataset FROM report_rows"
        )
    }
    assert all(row.predicted_dataset in labels for row in rows)
    assert all(row.is_known == (row.named_dataset in labels) for row in rows)
    assert (
        mean(row.predicted_dataset == row.named_dataset for row in rows if row.is_known)
        >= 0.85
    )


def test_classifier_predicts_from_cells_not_file_name(spark, awkward, tmp_path):
    files = [row for row in awkward.tables["workbook_files"] if row[:2] == (9, 1)]
    renamed = [(9, 2, f"scan {row[2]}", *row[3:]) for row in files]
    input_dir = write_archive(
        tmp_path, **awkward.tables | {"workbook_files": files + renamed}
    )
    rows = {
        row.file_name: row
        for row in recognition.sheet_dataset_classifier(spark, input_dir).collect()
    }
    for name in {row[2] for row in files}:
        assert rows[name].is_known and not rows[f"scan {name}"].is_known
        assert rows[name].predicted_dataset == rows[f"scan {name}"].predicted_dataset


def test_coverage_estimates_are_within_five_percent(spark, tables_dir):
    groups = defaultdict(list)
    for fact in _query_facts(tables_dir):
        groups[fact[2], fact[5]].append(fact)
        groups[fact[2], profiling.ALL_YEARS].append(fact)
    rows = profiling.approx_coverage_counts(spark, tables_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        facts = groups[row[:2]]
        distinct_keys = [
            {f[0] for f in facts},
            {(f[0], f[4]) for f in facts},
            {(f[0], *f[2:]) for f in facts},
        ]
        assert row.fact_count == len(facts)
        assert row[3:] == pytest.approx(list(map(len, distinct_keys)), rel=0.05, abs=2)


def test_quantile_ranks_are_within_half_a_percent(spark, tables_dir):
    groups = _group_by_key(
        [(fact[2], fact[5], fact[6]) for fact in _query_facts(tables_dir)], 2
    )
    rows = profiling.approx_figure_quantiles(spark, tables_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        amounts = np.array(groups[row[:2]]).ravel()
        assert (row.fact_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in profiling.QUANTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).mean() <= quantile + 0.005
            assert (amounts <= row[name]).mean() >= quantile - 0.005


def test_audit_sample_is_uniform_within_strata_and_matches_source(spark, sample_dir):
    latest = [
        (f[0], f[2], f[5], f[3], f[4], f[6], f[1])
        for f in _query_facts(sample_dir, term="latest_facts")
    ]
    strata = _group_by_key(latest, 2)
    samples = _group_by_key(profiling.audit_sample(spark, sample_dir).collect(), 2)
    assert samples.keys() == strata.keys()
    in_first_half = []
    for stratum, rows in samples.items():
        facts = strata[stratum]
        assert len(set(rows)) == len(rows) == min(20, len(facts))
        for section, country, year, amount, release_id, size, weight in rows:
            assert (size, weight) == (len(facts), len(facts) / len(rows))
            in_first_half.append(
                facts.index((year, section, country, amount, release_id)) < size / 2
            )
    assert 0.43 <= mean(in_first_half) <= 0.57


def test_audit_sample_does_not_depend_on_row_order(spark, awkward, tmp_path):
    reordered_dir = _with_altered_years(awkward, tmp_path, None, lambda year: False)
    assert_same_rows(
        profiling.audit_sample(spark, awkward.folder),
        profiling.audit_sample(spark, reordered_dir),
    )
