"""Forward settlements: the decoded forward curve and the views built on it.

A forward curve has two time axes: the trade date a price settled and the
strip (delivery day for daily contracts, first of the month for monthly
ones). The code lists and the curve master are small dimensions; they are
decoded onto the curve master first and the large settlement table is
joined once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import calendar as cal
from gridlens.functions import codes
from gridlens.sources.tables import nan_to_null

FORWARD_COLUMNS = ["curve_id", "trade_date", "strip", "expiration_date", "settlement_price",
                   "hub", "commodity", "contract", "contract_type", "exchange", "product"]


def _date(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def decoded_curves(forwards: DataFrame, forward_codes: DataFrame,
                   imports: DataFrame | None = None,
                   kinds: Mapping[str, str] = codes.FORWARD_CODE_KINDS) -> DataFrame:
    """The curve master with the six code ids replaced by their names.

    Each name is looked up by (kind, id) with a left join, so a missing code
    gives a null name. When an import registry is given, a curve is repeated
    once per registry row with equal commodity, contract and exchange names
    (a curve with no match is kept once), as a plain left join would.
    """
    curves = forwards.select("curve_id", "strip", "expiration_date", *kinds.values())
    for kind, id_col in kinds.items():
        names = forward_codes.where(F.col("kind") == kind).select(
            F.col("code_id").alias(id_col), F.col("name").alias(kind))
        curves = curves.join(names, id_col, "left")
    curves = curves.select("curve_id", "strip", "expiration_date", *kinds)
    if imports is not None:
        keys = imports.select(F.col("commodity").alias("_c"), F.col("contract").alias("_k"),
                              F.col("exchange").alias("_e"))
        cond = ((curves["commodity"] == keys["_c"]) & (curves["contract"] == keys["_k"]) &
                (curves["exchange"] == keys["_e"]))
        curves = curves.join(keys, cond, "left").drop("_c", "_k", "_e")
    return curves


def forward_curve(forward_prices: DataFrame, forwards: DataFrame, forward_codes: DataFrame,
                  imports: DataFrame | None = None) -> DataFrame:
    """Forward settlements with strip, expiry and the six decoded names.

    Every settlement row is kept (repeats too); a curve missing from the
    master gives null attributes.
    """
    curves = decoded_curves(forwards, forward_codes, imports)
    rows = forward_prices.select("curve_id", "trade_date", "settlement_price").join(
        curves, "curve_id", "left")
    return rows.select("curve_id", "trade_date", "settlement_price", "strip",
                       "expiration_date", "hub", "commodity", "contract", "contract_type",
                       "exchange", "product")


def _tagged(rows: DataFrame, curve_source: str, market: str) -> DataFrame:
    return rows.select(F.lit(curve_source).alias("curve_source"), F.lit(market).alias("market"),
                       F.lit(codes.CURRENT_LABEL).alias("lbl"), *FORWARD_COLUMNS)


def gas_forward_curve(curve: DataFrame, after: str = "2019-01-01",
                      product: str = codes.GAS_PRODUCT, hub: str = codes.GAS_HUB) -> DataFrame:
    """The whole gas futures curve of one product and hub traded after
    ``after``, with three constant tags."""
    rows = curve.where((F.col("trade_date") > _date(after)) & (F.col("product") == product) &
                       (F.col("hub") == hub))
    return _tagged(rows, codes.CURVE_SOURCE, codes.GAS_MARKET)


def north_power_forwards(curve: DataFrame, after: str = "2017-01-01",
                         contracts: Sequence[str] = codes.NORTH_POWER_CONTRACTS) -> DataFrame:
    """Settlements of the north power contracts traded after ``after``."""
    rows = curve.where(F.col("contract").isin(list(contracts)) &
                       (F.col("trade_date") > _date(after)))
    return _tagged(rows, codes.CURVE_SOURCE, codes.POWER_MARKET)


def prompt_month(curve: DataFrame, contract: str, after: str = "2017-01-01") -> DataFrame:
    """Rows of ``contract`` whose strip is the month after the trade month."""
    strip_date = cal.nth_month_start("trade_date", 1)
    rows = curve.where((F.col("contract") == contract) & (F.col("trade_date") > _date(after)) &
                       (F.col("strip") == strip_date))
    return rows.select(F.col("trade_date").alias("date"), strip_date.alias("strip_date"),
                       F.lit(codes.CURRENT_LABEL).alias("lbl"), *FORWARD_COLUMNS)


def report_contracts(curve: DataFrame) -> DataFrame:
    """The rows that the gas, north power and north heat-rate datasets use."""
    contracts = [*codes.NORTH_POWER_CONTRACTS, codes.NORTH_HEAT_RATE]
    return curve.where(F.col("contract").isin(contracts) |
                       ((F.col("product") == codes.GAS_PRODUCT) & (F.col("hub") == codes.GAS_HUB)))


def north_heat_rate(curve: DataFrame, after: str = "2017-01-01") -> DataFrame:
    """Prompt-month settlements of the north heat-rate contract."""
    return prompt_month(curve, codes.NORTH_HEAT_RATE, after)


def west_heat_rate(curve: DataFrame, after: str = "2017-01-01") -> DataFrame:
    """Prompt-month settlements of the west heat-rate contract."""
    return prompt_month(curve, codes.WEST_HEAT_RATE, after)


def gas_nearby_contracts(gas_curve: DataFrame) -> DataFrame:
    """For each gas trade date, the prompt, second and third nearby contracts.

    The three legs are the rows whose strip is the first of the first,
    second and third month after the trade month; they are inner-joined on
    the trade date, so a date missing any leg drops and repeated rows
    multiply.
    """
    legs = []
    for n, (strip_name, price_name) in enumerate(
            [("strip_date", "settlement_price"), ("strip_date_2", "second_nearest"),
             ("strip_date_3", "third_nearest")], start=1):
        leg = gas_curve.where(F.col("strip") == cal.nth_month_start("trade_date", n)).select(
            F.col("trade_date").alias("date"), F.col("strip").alias(strip_name),
            F.col("settlement_price").alias(price_name))
        legs.append(leg)
    return legs[0].join(legs[1], "date").join(legs[2], "date").select(
        "date", "strip_date", "settlement_price", "strip_date_2", "second_nearest",
        "strip_date_3", "third_nearest")


def gas_calendar_spreads(nearby: DataFrame) -> DataFrame:
    """Second and third nearby minus the prompt contract, per trade date."""
    return nearby.withColumns({
        "nat_gas_basis": F.col("second_nearest") - F.col("settlement_price"),
        "nat_gas_basis_2": F.col("third_nearest") - F.col("settlement_price")})


def gas_and_heat_rate(nearby: DataFrame, heat_rate: DataFrame) -> DataFrame:
    """Prompt gas price beside the prompt heat rate of the same trade date."""
    gas = nearby.select("date", F.col("strip_date").alias("gas_strip_date"),
                        F.col("settlement_price").alias("gas_price"))
    hr = heat_rate.select("date", F.col("strip_date").alias("hr_strip_date"),
                          F.col("settlement_price").alias("hr"))
    return gas.join(hr, "date")


def fixed_lead_price(power: DataFrame, tdelta: int = -14, as_of: str | dt.date | None = None,
                     after: str = "2018-01-01", weekend_lead: int = -4,
                     weekday: str = codes.WEEKDAY_DAILY,
                     weekend: str = codes.WEEKEND_DAILY) -> DataFrame:
    """Price of each delivery day quoted a fixed number of days earlier.

    Weekday leg: for each trade date ``d`` of the weekday contract, its rows
    with strip ``d`` traded on ``d + tdelta``. Weekend leg: for each
    Saturday and Sunday ``d`` from ``after`` to the day before ``as_of``
    (default today) that is not a weekday trade date, the weekend contract's
    rows with strip ``d`` traded on ``d + weekend_lead``. ``trade_date`` is
    the delivery day; ``day`` names the weekend day and is null on weekdays.
    Both legs are filters plus one semi or anti join on the trade calendar,
    so no calendar table is built.
    """
    q = power.where(F.col("trade_date") > _date(after))
    end = q.where(F.col("contract") == weekday)
    calendar = end.select(F.col("trade_date").alias("strip")).distinct()
    weekday_leg = (end.where(F.col("trade_date") == F.date_add("strip", tdelta))
                   .join(calendar, "strip", "left_semi")
                   .select(F.col("strip").alias("trade_date"),
                           F.date_add("strip", tdelta).alias("second_trade_date"),
                           F.col("trade_date").alias("quote_trade_date"), "strip",
                           "settlement_price", "contract",
                           F.lit(None).cast("string").alias("day")))
    last_day = F.date_sub(F.current_date() if as_of is None else _date(as_of), 1)
    ned = q.where((F.col("contract") == weekend) & cal.is_weekend("strip") &
                  F.col("strip").between(_date(after), last_day) &
                  (F.col("trade_date") == F.date_add("strip", weekend_lead)))
    weekend_leg = (ned.join(calendar, "strip", "left_anti")
                   .select(F.col("strip").alias("trade_date"),
                           F.date_add("strip", weekend_lead).alias("second_trade_date"),
                           F.col("trade_date").alias("quote_trade_date"), "strip",
                           "settlement_price", "contract",
                           cal.weekend_day_name("strip").alias("day")))
    return weekday_leg.unionByName(weekend_leg)


def term_structure(power: DataFrame, enter_date: str = "2023-02-08", window_1: int = 4,
                   window_2: int = 10, days_ahead: int = 28,
                   contract_name: str = codes.WEEKDAY_DAILY) -> DataFrame:
    """Three snapshots of one contract's daily curve over the coming weeks.

    ``t0`` is the day before ``enter_date``; ``t1`` is ``window_1`` days
    before ``t0`` and ``t2`` ``window_2`` days before ``t1``. Each snapshot
    keeps strips from ``t0`` to ``t0 + days_ahead``. A day without trades
    gives an empty snapshot.
    """
    t0 = dt.date.fromisoformat(enter_date) - dt.timedelta(days=1)
    t1 = t0 - dt.timedelta(days=window_1)
    t2 = t1 - dt.timedelta(days=window_2)
    snaps = F.array(*[F.struct(F.lit(n).alias("snapshot"), F.lit(d).alias("t"))
                      for n, d in (("current", t0), ("current_1", t1), ("current_2", t2))])
    rows = power.where((F.col("contract") == contract_name) &
                       F.col("trade_date").isin(t0, t1, t2) &
                       F.col("strip").between(F.lit(t0), F.lit(t0 + dt.timedelta(days=days_ahead))))
    tagged = rows.select("trade_date", "strip", "settlement_price", F.inline(snaps))
    return tagged.where(F.col("t") == F.col("trade_date")).select(
        "snapshot", "trade_date", "strip", "settlement_price")


def forward_curve_daily_change(forward_prices: DataFrame, forwards: DataFrame,
                               forward_codes: DataFrame) -> DataFrame:
    """Day-over-day settlement change of every forward curve.

    Repeated and revised settlements of one curve and trade date are
    averaged first; the window then runs per curve, so work spreads across
    curves and each window partition is one curve's trading history.
    """
    from pyspark.sql import Window

    daily = (forward_prices.where(F.col("settlement_price").isNotNull())
             .groupBy("curve_id", "trade_date").agg(F.avg("settlement_price").alias("price")))
    w = Window.partitionBy("curve_id").orderBy("trade_date")
    changes = daily.select("curve_id", "trade_date", "price",
                           F.lag("trade_date").over(w).alias("prev_trade_date"),
                           (F.col("price") - F.lag("price").over(w)).alias("change"))
    names = forward_codes.where(F.col("kind") == "contract").select(
        F.col("code_id").alias("contract_id"), F.col("name").alias("contract"))
    contract = forwards.select("curve_id", "contract_id").join(names, "contract_id", "left")
    return changes.join(contract.select("curve_id", "contract"), "curve_id", "left").select(
        "curve_id", "contract", "trade_date", "price", "prev_trade_date", "change")


def daily_forward_marks(forward_prices: DataFrame, forwards: DataFrame, max_age: int = 5) -> DataFrame:
    """Every curve's value on every calendar day: its last settlement, at most
    ``max_age`` days old.

    A quote is the mean price of a curve and trade date, nulls and NaN left
    out. It is carried on to the day before the next quote and not beyond the
    curve's expiry; a curve missing from the master has none.
    """
    quotes = (forward_prices.withColumn("mark", nan_to_null("settlement_price")).where(F.col("mark").isNotNull())
              .groupBy("curve_id", F.col("trade_date").alias("quote_date")).agg(F.avg("mark").alias("mark")))
    following = F.lead("quote_date").over(Window.partitionBy("curve_id").orderBy("quote_date"))
    last = F.least(F.date_add("quote_date", max_age), F.date_sub(following, 1), F.col("expiration_date"))
    return (quotes.join(forwards.select("curve_id", "expiration_date"), "curve_id", "left")
            .withColumn("last", last).where(F.col("last") >= F.col("quote_date"))
            .select("curve_id", F.explode(F.sequence("quote_date", "last")).alias("date"), "mark", "quote_date")
            .withColumn("age_days", F.date_diff("date", "quote_date")))


def power_gas_hedge_ratio(power: DataFrame, gas: DataFrame, window_days: int = 60,
                          contracts: Sequence[str] = ("FSP", "TPO", "XPC", "XPD")) -> DataFrame:
    """How monthly power forwards moved with gas for the same delivery month.

    Per contract, strip and trade date with both prices: slope and correlation
    of power on gas over the ``window_days`` calendar days up to that date,
    and the number of days in them that have both prices.
    """
    def prices(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        known = rows.withColumn(name, nan_to_null("settlement_price")).where(F.col(name).isNotNull())
        return known.groupBy(*keys).agg(F.avg(name).alias(name))

    both = (prices(power.where(F.col("contract").isin(*contracts)), ["contract", "strip", "trade_date"], "power")
            .join(prices(gas, ["strip", "trade_date"], "gas"), ["strip", "trade_date"]))
    window = (Window.partitionBy("contract", "strip").orderBy(F.unix_date("trade_date"))
              .rangeBetween(1 - window_days, Window.currentRow))
    varies = lambda c: F.min(c).over(window) < F.max(c).over(window)
    together, spread = F.covar_pop("power", "gas").over(window), lambda c: F.stddev_pop(c).over(window)
    return both.select(
        "contract", "strip", "trade_date", F.count("*").over(window).alias("n"),
        F.when(varies("gas"), F.try_divide(together, F.var_pop("gas").over(window))).alias("slope"),
        F.when(varies("gas") & varies("power"), F.try_divide(together, spread("gas") * spread("power"))).alias("correlation"))
