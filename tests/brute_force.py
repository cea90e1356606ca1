"""Brute-force reference implementations of the library's computations, written for clarity over speed."""

import csv
import io
import math
import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from statistics import median
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

from orderlens.functions.csv_text import NULL_MARKERS
from orderlens.sources.schemas import RECORD_TABLES, SCHEMAS
from tests.support import read_raw_rows


class Month(NamedTuple):
    name: str
    revenue: Fraction
    orders: int


def build_monthly_series(
    fact_rows: Iterable[Row], keys: Sequence[str]
) -> dict[tuple, list[Month]]:
    """Return each series long enough to forecast, in exact fractions, dropping an incomplete last month."""
    grouped_rows = defaultdict(lambda: defaultdict(list))
    for row in fact_rows:
        grouped_rows[tuple(row[key] for key in keys)][row.year_month].append(row)
    series = {}
    for key, rows_by_month in grouped_rows.items():
        months = [
            Month(
                name,
                sum(Fraction(f"{row.revenue:.6f}") for row in rows),
                len({row.order_id for row in rows}),
            )
            for name, rows in sorted(rows_by_month.items())
        ]
        if months[-1].revenue < median(month.revenue for month in months) / 5:
            months.pop()
        if len(months) >= 7 and None not in key:
            series[key] = months
    return series


def features(months: Sequence[Month], t: int) -> list[Fraction]:
    lags = [months[t - lag].revenue for lag in (1, 2, 3)]
    return [Fraction(t), *lags, sum(lags) / 3, Fraction(months[t].orders)]


def fit_least_squares(x: Sequence[Sequence[Fraction]], y: Sequence[Fraction]):
    """Return a predictor for the exact minimum-norm fit, which conjugate gradient reaches when started from zero."""
    x = np.array(x, dtype=object)
    y = np.array(y, dtype=object)
    x_mean = x.sum(axis=0) / len(y)
    y_mean = y.sum() / len(y)
    gram = (x - x_mean).T @ (x - x_mean)
    residual = (x - x_mean).T @ (y - y_mean)
    weights, direction = residual * 0, residual
    while squared_norm := residual @ residual:
        step = squared_norm / (direction @ gram @ direction)
        weights, residual = weights + step * direction, residual - step * (
            gram @ direction
        )
        direction = residual + (residual @ residual) / squared_norm * direction
    return lambda point: y_mean + (np.array(point, dtype=object) - x_mean) @ weights


def fit_linear_model(months: Sequence[Month]):
    train_indices = range(3, len(months))
    return fit_least_squares(
        [features(months, t) for t in train_indices],
        [months[t].revenue for t in train_indices],
    )


def forecast(months: Sequence[Month], horizon: int) -> list[Month]:
    """Recursively forecast the next ``horizon`` months with a linear model fitted to ``months``."""
    model = fit_linear_model(months)
    history = list(months)
    for t in range(len(months), len(months) + horizon):
        year, month = map(int, history[-1].name.split("-"))
        orders = sum(prior_month.orders for prior_month in history[-3:]) // 3
        history.append(
            Month(f"{year + month // 12}-{month % 12 + 1:02}", Fraction(0), orders)
        )
        history[t] = history[t]._replace(
            revenue=max(Fraction(float(model(features(history, t)))), Fraction(0))
        )
    return history[len(months) :]


def isolation_scores(points: np.ndarray, num_trees: int) -> np.ndarray:
    """Compute isolation forest scores, growing each tree recursively on its own random subsample of the points."""
    rng = random.Random(1)
    sample_size = min(256, len(points))

    def average_path_length(count: int) -> float:
        return (
            count - 1
            if count <= 2
            else 2 * (math.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count
        )

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = [
            f for f in range(sample.shape[1]) if sample[:, f].min() < sample[:, f].max()
        ]
        if not splittable_features or depth == math.ceil(math.log2(sample_size)):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        f = rng.choice(splittable_features)
        threshold = rng.uniform(
            sample[:, f].min(), math.nextafter(sample[:, f].max(), -math.inf)
        )
        grow_tree(
            sample[sample[:, f] <= threshold],
            indices[points[indices, f] <= threshold],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, f] > threshold],
            indices[points[indices, f] > threshold],
            depth + 1,
        )

    path_lengths = np.zeros(len(points))
    for _ in range(num_trees):
        grow_tree(
            points[rng.sample(range(len(points)), sample_size)],
            np.arange(len(points)),
            0,
        )
    return (
        2 ** (-path_lengths / num_trees / average_path_length(sample_size))
        if sample_size > 1
        else np.full(len(points), 0.5)
    )


def within_rank_error(estimate: float, values: Iterable[float], p: float) -> bool:
    """Return whether a quantile estimate is within a relative rank error of 0.0001, plus two ranks."""
    sorted_values = sorted(values)
    rank = p * len(sorted_values)
    tolerance = 0.0001 * len(sorted_values) + 2
    low = max(math.floor(rank - tolerance), 1)
    high = min(math.ceil(rank + tolerance), len(sorted_values))
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def parse_export_files(folder):
    """Return the raw text and parsed fields of the data records for each file drop and known table."""
    records_by_file = defaultdict(list)
    for _, drop_no, table, text in read_raw_rows(folder, "csv_records"):
        if table in RECORD_TABLES:
            records = records_by_file[drop_no, table]
            if text and text.removeprefix("\ufeff") != ",".join(SCHEMAS[table].names):
                fields = next(csv.reader(io.StringIO(text, newline="")))
                records.append(
                    (
                        text,
                        [
                            None if field in ("", *NULL_MARKERS) else field
                            for field in fields
                        ],
                    )
                )
    return records_by_file


def expected_ingest_counts(folder):
    """Count valid records, malformed records and null cells for each file drop and table with data records."""
    counts = []
    for (drop_no, table), records in parse_export_files(folder).items():
        valid_records = [
            fields for _, fields in records if len(fields) == len(SCHEMAS[table])
        ]
        null_count = sum(fields.count(None) for fields in valid_records)
        if records:
            counts.append(
                (
                    drop_no,
                    table,
                    len(valid_records),
                    len(records) - len(valid_records),
                    null_count,
                )
            )
    return counts
