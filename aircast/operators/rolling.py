"""Lags, differences and rolling statistics as window columns. A statistic is null unless its window is complete.

Spark recomputes a sliding frame aggregate for every row. This module instead composes each window from smaller
blocks already computed for earlier rows: 24 rows are four blocks of 6, and 6 are three blocks of 2. That takes 6
lookups instead of 24 updates. Unlike a running total it never subtracts, so an outlier leaves no floating-point
error behind once it is outside the window.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from itertools import accumulate, combinations

from aircast.operators.windows import WindowColumn


def lag_features(columns: Iterable[str], offset: int = 1) -> list[WindowColumn]:
    """Build `<column>_lag_<offset>`: the value `offset` rows earlier, regardless of elapsed time."""
    return [
        _derive_column(f"{c}_lag_{offset}", "{}", [_lag(_window_sum(c, 1), offset)])
        for c in columns
    ]


def change_rates(columns: Iterable[str]) -> list[WindowColumn]:
    """Build `<column>_change_rate`: the difference from the previous row, not a ratio."""
    return [
        _derive_column(
            f"{c}_change_rate",
            "{} - {}",
            [_window_sum(c, 1), _lag(_window_sum(c, 1), 1)],
        )
        for c in columns
    ]


def rolling_sum(columns: Iterable[str], rows: int) -> list[WindowColumn]:
    """Build `cumulative_<column>`: the sum of the last `rows` rows, not a running total."""
    return [
        _derive_column(f"cumulative_{c}", "{}", [_window_sum(c, rows)]) for c in columns
    ]


def rolling_mean(columns: Iterable[str], rows: int) -> list[WindowColumn]:
    """Build `<column>_rolling_avg`: the mean of the last `rows` rows."""
    return [
        _derive_column(f"{c}_rolling_avg", f"{{}} / {rows}", [_window_sum(c, rows)])
        for c in columns
    ]


def rolling_std(columns: Iterable[str], rows: int) -> list[WindowColumn]:
    """Build `<column>_rolling_std`: the sample standard deviation of the last `rows` rows."""
    return [
        _derive_column(
            f"{c}_rolling_std",
            f"sqrt(try_divide({{}}, {rows - 1}))",
            [_window_squared_deviations(c, rows)],
        )
        for c in columns
    ]


def rolling_min(columns: Iterable[str], rows: int) -> list[WindowColumn]:
    """Build `<column>_rolling_min`: the minimum of the last `rows` rows."""
    return [
        _null_if_incomplete(
            f"{c}_rolling_min", _window_extreme("least", c, rows), c, rows
        )
        for c in columns
    ]


def rolling_max(columns: Iterable[str], rows: int) -> list[WindowColumn]:
    """Build `<column>_rolling_max`: the maximum of the last `rows` rows."""
    return [
        _null_if_incomplete(
            f"{c}_rolling_max", _window_extreme("greatest", c, rows), c, rows
        )
        for c in columns
    ]


@cache
def _window_sum(column: str, rows: int) -> WindowColumn:
    name = f"_{column}_sum_{rows}"
    if rows == 1:
        return WindowColumn(name, f"double({column})")
    blocks = _block_statistics(partial(_window_sum, column), rows)
    return _derive_column(name, " + ".join("{}" for _ in blocks), blocks)


@cache
def _window_extreme(function: str, column: str, rows: int) -> WindowColumn:
    if rows == 1:
        return _window_sum(column, 1)
    blocks = _block_statistics(partial(_window_extreme, function, column), rows)
    return _derive_column(
        f"_{column}_{function}_{rows}",
        f"{function}({', '.join('{}' for _ in blocks)})",
        blocks,
    )


@cache
def _window_squared_deviations(column: str, rows: int) -> WindowColumn:
    """Build the sum of squared deviations from the window mean, from its within-block and between-block terms."""
    name = f"_{column}_squares_{rows}"
    if rows == 1:
        return _derive_column(name, "0 * {}", [_window_sum(column, 1)])
    sizes = _block_sizes(rows)
    sums = _block_statistics(partial(_window_sum, column), rows)
    within = (
        _block_statistics(partial(_window_squared_deviations, column), rows)
        if sizes[0] > 1
        else []
    )
    if sizes[0] == sizes[-1]:
        between = " + ".join(
            f"pow({a.name} - {b.name}, 2)" for a, b in combinations(sums, 2)
        )
    else:
        between = f"pow({sums[0].name} / {rows - 1} - {sums[1].name}, 2) * {rows - 1}"
    return _derive_column(
        name,
        " + ".join([*(block.name for block in within), f"({between}) / {rows}"]),
        [*within, *sums],
    )


def _block_sizes(rows: int) -> list[int]:
    """Split a window into four, three or two equal blocks, falling back to `[rows - 1, 1]`."""
    if rows < 1:
        raise ValueError("A window holds at least one row.")
    return next(
        ([rows // count] * count for count in (4, 3, 2) if rows % count == 0),
        [rows - 1, 1],
    )


def _block_statistics(
    statistic: Callable[[int], WindowColumn], rows: int
) -> list[WindowColumn]:
    sizes = _block_sizes(rows)
    return [
        _lag(statistic(size), offset)
        for size, offset in zip(sizes, accumulate(sizes, initial=0))
    ]


def _lag(column: WindowColumn, offset: int) -> WindowColumn:
    if not offset:
        return column
    sql = f"lag({column.name}, {offset}) OVER ({{series}})"
    return WindowColumn(
        f"{column.name}_back_{offset}", sql, column.before + offset, uses=(column,)
    )


def _null_if_incomplete(
    name: str, extreme: WindowColumn, column: str, rows: int
) -> WindowColumn:
    """Null out `extreme` for incomplete windows. The sum detects them, since `least` and `greatest` skip nulls."""
    return _derive_column(
        name, "if({} IS NULL, NULL, {})", [_window_sum(column, rows), extreme]
    )


def _derive_column(
    name: str, template: str, dependencies: Sequence[WindowColumn]
) -> WindowColumn:
    sql = template.format(*(dep.name for dep in dependencies))
    return WindowColumn(
        name, sql, max(dep.before for dep in dependencies), uses=tuple(dependencies)
    )
