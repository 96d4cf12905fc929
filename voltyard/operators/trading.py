"""Battery arbitrage analysis on settled prices: best single trade, optimal schedule and signal backtesting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    get,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from voltyard.keys import SITE_KEY, SITE_DAY_KEY
from voltyard.operators.market import PRICE, SIGNAL_QUANTILES, with_price_signals
from voltyard.session import checkpoint


@dataclass(frozen=True)
class BatteryStorage:
    """A battery that charges or discharges 1 MWh per hour. All efficiency losses are applied on discharge."""

    capacity_mwh: int = 4
    efficiency: float = 0.9

    def cash(self, level_change: Column, price: Column) -> Column:
        """Return the cash flow for an hour in which the charge level changes by ``level_change`` (1, 0 or -1)."""
        return (
            when(level_change > 0, -price)
            .when(level_change < 0, self.efficiency * price)
            .otherwise(0.0)
        )

    def levels(self) -> Column:
        return sequence(lit(0), lit(self.capacity_mwh))


def _collect_hours_by_day(prices: DataFrame, *fields: str) -> DataFrame:
    """Return one row per site and day, with hourly records collected into an ``hours`` array sorted by timestamp."""
    return prices.groupBy(*SITE_DAY_KEY).agg(
        sort_array(collect_list(struct("ts", PRICE, *fields))).alias("hours")
    )


def find_best_trade(
    settled_prices: DataFrame, battery: BatteryStorage = BatteryStorage()
) -> DataFrame:
    """Find the best buy-then-sell trade per site and day, even if it makes a loss. Ties go to the earliest hours.

    Each purchase's margin comes from a running maximum of the later prices, which avoids a self-join.
    """

    def compute_margin(sell_price: Column, buy_price: Column) -> Column:
        return F.round(battery.efficiency * sell_price - buy_price, 6)

    price, buy = col(PRICE), col("buy")
    latest_first = Window.partitionBy(*SITE_DAY_KEY).orderBy(desc("ts"))
    later_hours = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    purchase = struct((-col("margin")).alias("rank"), "ts", PRICE, "margin")
    return (
        settled_prices.withColumn(
            "margin", compute_margin(F.max(price).over(later_hours), price)
        )
        .withColumn(
            "buy",
            F.min(when(col("margin").isNotNull(), purchase)).over(
                Window.partitionBy(*SITE_DAY_KEY)
            ),
        )
        .filter(
            (col("ts") > buy["ts"])
            & (compute_margin(price, buy[PRICE]) == buy["margin"])
        )
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.min(buy["ts"]).alias("buy_ts"),
            F.min("ts").alias("sell_ts"),
            F.min(buy[PRICE]).alias("buy_price"),
            min_by(price, "ts").alias("sell_price"),
            F.min(buy["margin"]).alias("margin_eur_mwh"),
        )
        .withColumn("profitable", col("margin_eur_mwh") > 0)
    )


def compute_optimal_schedule(
    settled_prices: DataFrame, battery: BatteryStorage = BatteryStorage()
) -> DataFrame:
    """Compute the most profitable hourly schedule per site and day, with the battery starting and ending empty.

    Uses dynamic programming over the day's hours, keeping the most profitable path to each charge level.
    """

    def make_path(profit: Column, levels: Column) -> Column:
        return struct(profit.alias("profit"), levels.alias("levels"))

    def extend_paths(paths: Column, price: Column) -> Column:
        def best_path_to(level: Column) -> Column:
            # An unreachable origin has a null profit, which sorts lowest. Ties favor holding to reduce cell wear.
            best = greatest(
                *(
                    struct(
                        (
                            get(paths, level - change)["profit"]
                            + battery.cash(lit(change), price)
                        ).alias("profit"),
                        lit(change == 0).alias("holds"),
                        (level - change).alias("origin"),
                    )
                    for change in (-1, 0, 1)
                )
            )
            return make_path(
                best["profit"],
                concat(get(paths, best["origin"])["levels"], array(level)),
            )

        return transform(battery.levels(), best_path_to)

    initial_paths = transform(
        battery.levels(), lambda level: make_path(when(level == 0, 0.0), array(level))
    )
    plan = aggregate(
        f"hours.{PRICE}",
        initial_paths.cast("array<struct<profit: double, levels: array<int>>>"),
        extend_paths,
    )[0]
    before = col("plan.levels")[col("place")]
    after = col("plan.levels")[col("place") + 1]
    return (
        _collect_hours_by_day(settled_prices)
        .withColumn("plan", plan)
        .select(*SITE_DAY_KEY, "plan", posexplode("hours").alias("place", "hour"))
        .select(
            *SITE_KEY,
            "hour.ts",
            "op_date",
            f"hour.{PRICE}",
            when(after > before, "CHARGE")
            .when(after < before, "DISCHARGE")
            .otherwise("HOLD")
            .alias("dispatch"),
            after.alias("stored_mwh"),
            battery.cash(after - before, col(f"hour.{PRICE}")).alias("cash_eur"),
            col("plan.profit").alias("day_profit_eur"),
        )
    )


def signal_backtest(
    settled_prices: DataFrame,
    battery: BatteryStorage = BatteryStorage(),
    quantiles: tuple[float, float] = SIGNAL_QUANTILES,
) -> DataFrame:
    """Backtest the price signals per site and day, carrying the battery's charge level over between days.

    A day depends on earlier days only through its opening level, so all days are simulated in parallel from every
    possible level and then composed into months. Only the monthly closing levels are chained sequentially per site.
    """

    def make_state(
        level: Column, charged: Column, discharged: Column, profit: Column
    ) -> Column:
        return struct(
            level.alias("level"),
            charged.alias("charged"),
            discharged.alias("discharged"),
            profit.alias("profit"),
        )

    def simulate_hour(state: Column, hour: Column) -> Column:
        change = when(
            (state["level"] + hour["wish"]).between(0, battery.capacity_mwh),
            hour["wish"],
        ).otherwise(0)
        return make_state(
            state["level"] + change,
            state["charged"] + (change > 0).cast("int"),
            state["discharged"] + (change < 0).cast("int"),
            state["profit"] + battery.cash(change, hour[PRICE]),
        )

    def simulate_day(opening_level: Column) -> Column:
        return aggregate(
            "signalled",
            make_state(opening_level, lit(0), lit(0), lit(0.0)),
            simulate_hour,
        )

    def append_closing_level(levels: Column, closing_levels: Column) -> Column:
        return concat(levels, array(closing_levels[element_at(levels, -1)]))

    def accumulate_levels(opening_level: Column, closings_col: str) -> Column:
        """Return each period's opening level and the final level, given each period's closing-level lookup array."""
        return aggregate(closings_col, array(opening_level), append_closing_level)

    def get_month_closing_level(opening_level: Column) -> Column:
        return element_at(accumulate_levels(opening_level, "days.closings"), -1)

    signal = col("recommendation")
    hourly_signals = with_price_signals(
        settled_prices, SITE_DAY_KEY, quantiles
    ).withColumn(
        "wish", when(signal == "CHARGE", 1).when(signal == "DISCHARGE", -1).otherwise(0)
    )
    days = (
        _collect_hours_by_day(hourly_signals, "wish")
        .withColumn("signalled", F.filter("hours", lambda hour: hour["wish"] != 0))
        .withColumns(
            {
                "signals": size("signalled"),
                "outcomes": transform(battery.levels(), simulate_day),
            }
        )
        .withColumn("closings", col("outcomes.level"))
    )
    months = checkpoint(
        days.groupBy(*SITE_KEY, trunc("op_date", "month").alias("month"))
        .agg(
            sort_array(
                collect_list(struct("op_date", "signals", "outcomes", "closings"))
            ).alias("days")
        )
        .withColumn("closings", transform(battery.levels(), get_month_closing_level))
    )
    month_openings = (
        months.groupBy(*SITE_KEY)
        .agg(sort_array(collect_list(struct("month", "closings"))).alias("months"))
        .withColumns(
            {
                "month": col("months.month"),
                "opening": accumulate_levels(lit(0), "months.closings"),
            }
        )
        .select(*SITE_KEY, inline(arrays_zip("month", "opening")))
    )
    outcome = col("day.outcomes")[col("openings")[col("place")]]
    return (
        months.join(month_openings, [*SITE_KEY, "month"])
        .withColumn("openings", accumulate_levels(col("opening"), "days.closings"))
        .select(*SITE_KEY, "openings", posexplode("days").alias("place", "day"))
        .select(
            *SITE_KEY,
            "day.op_date",
            outcome["charged"].cast("long").alias("charged_hours"),
            outcome["discharged"].cast("long").alias("discharged_hours"),
            (col("day.signals") - outcome["charged"] - outcome["discharged"])
            .cast("long")
            .alias("blocked_hours"),
            outcome["profit"].alias("profit_eur"),
            outcome["level"].alias("end_stored_mwh"),
        )
    )


def spread_capture(
    revenue: DataFrame,
    settled_prices: DataFrame,
    battery: BatteryStorage = BatteryStorage(),
) -> DataFrame:
    """Compare each site's daily margin between its mean buy and sell prices with that of the best single trade.

    ``revenue`` is the daily arbitrage revenue. Margins are per MWh, so sites of any size are comparable. Days on which
    a site did not both buy and sell are excluded, and ``capture_percent`` is null if no profitable trade existed.
    """
    best_trades = find_best_trade(settled_prices, battery).select(
        *SITE_DAY_KEY, col("margin_eur_mwh").alias("best_margin_eur_mwh")
    )
    buy_price = col("cost_eur") / col("bought_mwh")
    sell_price = col("revenue_eur") / col("sold_mwh")
    margin = battery.efficiency * sell_price - buy_price
    best_margin = col("best_margin_eur_mwh")
    return (
        revenue.filter("bought_mwh > 0 AND sold_mwh > 0")
        .join(best_trades, list(SITE_DAY_KEY))
        .select(
            *SITE_DAY_KEY,
            buy_price.alias("mean_buy_price"),
            sell_price.alias("mean_sell_price"),
            margin.alias("margin_eur_mwh"),
            best_margin,
            when(best_margin > 0, 100 * margin / best_margin).alias("capture_percent"),
        )
    )
