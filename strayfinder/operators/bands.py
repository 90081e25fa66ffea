"""Exponentially weighted means and Bollinger bands over daily series, for all keys at once.

The input has at most one row per key and day, and no missing value. A day without a row, between a key's first
and last day, is a *missing day* and counts as 0. With ``r = (span - 1) / (span + 1)``, the day ``i`` days back has
weight ``r ** i``, and the standard deviation is bias-corrected, as in pandas' ``ewm(span)``.

Three design choices keep this efficient and numerically stable:

* Missing days are handled in closed form, so only observed days are shuffled and sorted. The length of a series
  is bounded by its date range, regardless of how many events its key has.
* A decayed sum is computed as a running sum of terms scaled by ``r ** -day``. The scale is reset for each block
  of days to prevent overflow.
* The sums accumulate day-to-day changes and non-negative variance increments instead of values and their
  squares. This avoids catastrophic cancellation and gives a constant series a standard deviation of exactly 0.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from strayfinder.functions.columns import not_null, quoted
from strayfinder.functions.numbers import double_sql

BAND_COLUMNS = ("midband", "ub", "lb", "pct_b")

# A block ends when its first day's weight has decayed to this value, which is negligible at double precision.
_BLOCK_DECAY = 1e-150


@dataclass(frozen=True)
class _Decay:
    """SQL builder for the exponential weights of one span. Days are indexed from 0 at the start of a series."""

    span: float

    def __post_init__(self):
        if not self.span > 1:
            raise ValueError("span must be greater than 1")

    @property
    def ratio(self) -> float:
        return (self.span - 1) / (self.span + 1)

    @property
    def block_days(self) -> int:
        return min(max(1, int(math.log(_BLOCK_DECAY) / math.log(self.ratio))), 2**30)

    def after(self, days: str) -> str:
        """Return SQL for the decay factor after ``days`` days."""
        return f"pow({double_sql(self.ratio)}, {days})"

    def total(self, days: str) -> str:
        """Return SQL for the total weight of the latest ``days`` days."""
        return f"((1 - {self.after(days)}) / {double_sql(1 - self.ratio)})"

    def past(self, day_index: str) -> str:
        """Return SQL for the total weight of all days before ``day_index``, as of that day."""
        return f"({double_sql(self.ratio)} * {self.total(day_index)})"


def daily_counts(
    events_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Count non-null ``value_col`` values per key and observed day. Rows with a null key or date are excluded."""
    grain = [*keys, date_col]
    return (
        events_df.where(not_null(*grain))
        .groupBy(*grain)
        .agg(count(value_col).alias(output_col))
    )


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a row for each missing day, with 0 in every column other than the keys and the date."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gaps_df = daily_df.withColumn(
        "_gap", coalesce(datediff(next_date, date_col) - 1, lit(0))
    )
    return _repeat_over_gaps(gaps_df, daily_df.columns, keys, date_col).drop(
        "_gap", "_quiet"
    )


def with_weighted_means(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    spans: Sequence[int],
) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of ``value_col`` through each row's day, for every span."""
    for span in spans:
        means_df = _with_means(daily_df, keys, date_col, value_col, _Decay(span)).where(
            "_is_home"
        )
        daily_df = means_df.selectExpr(
            *map(quoted, daily_df.columns), f"_mean AS {quoted(f'ema_{span}')}"
        )
    return daily_df


def bollinger_bands(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    span: float,
    weight: float,
    quiet_days: bool = True,
) -> DataFrame:
    """Add ``midband``, ``stdev``, the bands ``ub`` and ``lb`` at ``weight`` standard deviations, and ``pct_b``.

    ``pct_b`` is the value's position between the bands: 0 on the lower and 1 on the upper. It is null while the
    series has been constant; on the first day, so are ``stdev`` and both bands. If ``quiet_days`` is true, the
    result also includes rows for missing days, as in ``fill_missing_days``.
    """
    if not weight > 0:
        raise ValueError("weight must be positive")
    decay = _Decay(span)
    state_df = _with_squared_deviations(
        _with_means(daily_df, keys, date_col, value_col, decay), keys, decay
    ).where("_is_home")
    if quiet_days:
        state_df = _advance_over_gap(
            _repeat_over_gaps(state_df, daily_df.columns, keys, date_col), decay
        )

    half_width = f"{double_sql(weight)} * stdev"
    stdev = expr(
        f"sqrt(try_divide(_spread * {double_sql((1 + decay.ratio) / 2)}, _past))"
    )
    return state_df.withColumn("stdev", stdev).selectExpr(
        *map(quoted, daily_df.columns),
        "_mean AS midband",
        "stdev",
        f"_mean + {half_width} AS ub",
        f"_mean - {half_width} AS lb",
        f"CASE WHEN stdev > 0 THEN 0.5D + _excess / (2 * {half_width}) WHEN _has_varied THEN 0.5D END AS pct_b",
    )


def band_spikes(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    span: float,
    weight: float,
) -> DataFrame:
    """Return the rows of a count series that are strictly above their upper band, with the band columns.

    Missing days count as 0 and can never exceed the mean, so no rows are generated for them.
    """
    limit = max_z_score(span)
    if weight >= limit:
        warnings.warn(
            f"no day can exceed weight {weight} at span {span}; the limit is {limit:.2f}",
            stacklevel=2,
        )
    return (
        bollinger_bands(
            daily_df, keys, date_col, value_col, span, weight, quiet_days=False
        )
        .where("pct_b > 1")
        .drop("stdev")
    )


def max_z_score(span: float) -> float:
    """Return the maximum z-score for a span. It is bounded because each value contributes to its own band."""
    ratio = _Decay(span).ratio
    return ratio * math.sqrt(2 / (1 - ratio**2))


def _with_series_position(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add each row's position in its series, along with lag, lead and other window helper columns.

    ``_x`` is the value, ``_day`` the offset from the series start, and ``_gap`` the number of missing days that follow.
    """
    date = quoted(date_col)
    x = col(quoted(value_col)).cast("double")
    ordered_window = Window.partitionBy(*keys).orderBy(date)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "_x": x,
        "_x_before": lag(x, 1, 0.0).over(ordered_window),
        "_previous": lag(date).over(ordered_window),
        "_next": lead(date).over(ordered_window),
        "_first": F.min(date).over(full_window),
        "_last": F.max(date).over(full_window),
        "_observed": row_number().over(ordered_window),
        "_differs": F.min(x).over(running_window) < F.max(x).over(running_window),
    }
    return daily_df.withColumns(window_exprs).selectExpr(
        "*",
        f"datediff({date}, _first) AS _day",
        f"coalesce(datediff(_next, {date}) - 1, 0) AS _gap",
        f"coalesce(datediff({date}, _previous) - 1, 0) AS _gap_before",
        "_differs OR (_x != 0 AND _observed <= _day) AS _has_varied",
    )


def _assign_blocks(df: DataFrame, decay: _Decay) -> DataFrame:
    """Add the ``_block`` in which a row is summed, and its ``_scale`` within that block.

    If the series extends into the next block, the row is duplicated there, only to provide history.
    ``_is_home`` is true for the row in its own block and false for the duplicate.
    """
    block_days = decay.block_days
    own_block = f"_day div {block_days}"
    last_block = f"datediff(_last, _first) div {block_days}"
    exploded_df = df.selectExpr(
        "*",
        f"explode(sequence({own_block}, least({own_block} + 1, {last_block}))) AS _block",
    )
    return exploded_df.selectExpr(
        "*",
        f"_block = {own_block} AS _is_home",
        f"{decay.after(f'_block * {block_days} - _day')} _scale",
    )


def _decayed_sum(
    term: str, keys: Sequence[str], through: int = Window.currentRow
) -> Column:
    """Return the running sum of ``term``, with each row exponentially weighted by its age."""
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, through)
    )
    return coalesce(expr(f"sum(({term}) * _scale)").over(window), lit(0.0)) / col(
        "_scale"
    )


def _with_means(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    decay: _Decay,
) -> DataFrame:
    """Add the weighted mean (``_mean``), the residual (``_excess``) and the total weight of prior days (``_past``).

    A change in the series shifts its difference from every earlier value by the same amount. The residual times
    the total weight therefore equals the decayed sum of each change times ``_past`` on the day of that change.
    """
    # A gap contributes two changes: down to 0 on the first missing day, and back up on the current day.
    step_down = (
        f"_x_before * {decay.past('_day - _gap_before')} * {decay.after('_gap_before')}"
    )
    step = f"if(_gap_before = 0, (_x - _x_before) * _past, _x * _past - {step_down})"
    return (
        _assign_blocks(
            _with_series_position(daily_df, keys, date_col, value_col), decay
        )
        .withColumn("_past", expr(decay.past("_day")))
        .withColumn("_steps", _decayed_sum(step, keys))
        .selectExpr("*", "_steps / (_past + 1) AS _excess", "_x - _excess AS _mean")
    )


def _with_squared_deviations(
    means_df: DataFrame, keys: Sequence[str], decay: _Decay
) -> DataFrame:
    """Add ``_spread``, the weighted sum of squared deviations from the mean, using Welford's algorithm."""
    observed_sum = _decayed_sum(
        "if(_day = 0, 0, _excess * _excess * (_past + 1) / _past)", keys
    )
    prior_gaps_sum = _decayed_sum(_gap_increment_sql("_gap", decay), keys, through=-1)
    return means_df.withColumn("_spread", observed_sum + prior_gaps_sum)


def _gap_increment_sql(days: str, decay: _Decay) -> str:
    """Return SQL for the ``_spread`` increment from the next ``days`` missing days, weighted as of the row's day."""
    weight_fraction = f"{decay.total(days)} / {decay.total(f'_day + {days} + 1')}"
    return f"if({days} = 0, 0, _mean * _mean * (_past + 1) * {weight_fraction})"


def _advance_over_gap(state_df: DataFrame, decay: _Decay) -> DataFrame:
    """Advance each row's running statistics by ``_quiet`` missing days."""
    decayed_mean = f"_mean * (_past + 1) * {decay.after('_quiet')} / {decay.total('_day + _quiet + 1')}"
    updates = {
        "_mean": f"if(_quiet = 0, _mean, {decayed_mean})",
        "_excess": f"if(_quiet = 0, _excess, -({decayed_mean}))",
        "_spread": f"(_spread + {_gap_increment_sql('_quiet', decay)}) * {decay.after('_quiet')}",
        "_past": decay.past("_day + _quiet"),
        "_has_varied": "_has_varied OR (_quiet > 0 AND _x != 0)",
    }
    return state_df.withColumns({name: expr(sql) for name, sql in updates.items()})


def _repeat_over_gaps(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], date_col: str
) -> DataFrame:
    """Repeat each row for the ``_gap`` missing days after it, indexed by ``_quiet`` and with counts set to 0."""
    count_exprs = {
        name: expr(f"if(_quiet = 0, {quoted(name)}, 0)")
        for name in columns
        if name not in (*keys, date_col)
    }
    exploded_df = df.selectExpr("*", "explode(sequence(0, _gap)) AS _quiet")
    return exploded_df.withColumns(
        {date_col: date_add(quoted(date_col), "_quiet"), **count_exprs}
    )
