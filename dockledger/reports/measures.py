"""Named measures over both fact tables, with arbitrary grouping attributes and filters.

Each fact table is aggregated to additive totals separately to avoid join fan-out, and a measure
is an expression over those totals. Item and warehouse attributes apply to both fact tables.
Supplier and calendar attributes apply only to order lines, with the calendar keyed on order date;
stock has its own month attribute, ``stock_month``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    date_add,
    expr,
    lit,
    struct,
    when,
)

from dockledger.functions.display import (
    PERCENTAGE,
    PLAIN,
    RUPEES,
    SIGNED_ONE_DECIMAL,
    ONE_DECIMAL,
    WHOLE_NUMBER,
    NumberFormat,
    month_sort_key,
)
from dockledger.functions.numbers import MONEY_TOTAL, ratio
from dockledger.model.dimensions import SUPPLIER
from dockledger.model.star import Model
from dockledger.operators.joins import skew_join
from dockledger.operators.ordering import dense_rank
from dockledger.operators.stacking import union_by_name
from dockledger.reports.stock import carry_forward_balances
from dockledger.schemas import get_column_names
from dockledger.sources.scratch import checkpoint

# Maps each attribute to a single value, a list or set of values, or a predicate on its column.
Filters = Mapping[str, object]

SHARED_ATTRIBUTES = (
    *get_column_names("silver_items"),
    *get_column_names("silver_warehouses"),
)
SUPPLIER_ATTRIBUTES = tuple(get_column_names("silver_suppliers"))
DATE_ATTRIBUTES = tuple(get_column_names("dim_date"))
STOCK_MONTH = "stock_month"
ATTRIBUTES = (*SHARED_ATTRIBUTES, *SUPPLIER_ATTRIBUTES, *DATE_ATTRIBUTES, STOCK_MONTH)

# The source aggregates that measures are computed from.
ORDERS = "orders"
PRIOR_ORDERS = "prior orders"
STOCK = "stock"
CARRIED_STOCK = "carried stock"


@dataclass(frozen=True)
class Measure:
    """A measure defined as ``amount``, optionally divided by ``per``.

    Both are SQL expressions over the totals of ``source``.
    """

    source: str
    style: NumberFormat
    amount: str
    per: str | None = None

    def value(self) -> Column:
        """Return the measure as an unrounded number."""
        amount = expr(self.amount)
        return ratio(amount, expr(self.per)) if self.per else amount

    def text(self) -> Column:
        """Return the measure formatted for display."""
        return self.style.render(
            expr(self.amount), expr(self.per) if self.per else None
        )


# The OTIF change is computed as one exact fraction. A period without deliveries counts as 0/1.
_CURRENT_OTIF_SQL = "if(delivered > 0, otif, 0)::DECIMAL(16, 0)"
_CURRENT_DELIVERED_SQL = "greatest(delivered, 1)::DECIMAL(16, 0)"

MEASURES: Mapping[str, Measure] = {
    "po_lines": Measure(ORDERS, WHOLE_NUMBER, "coalesce(lines, 0)"),
    "delivered_lines": Measure(ORDERS, WHOLE_NUMBER, "coalesce(delivered, 0)"),
    "order_value": Measure(ORDERS, RUPEES, f"ordered::{MONEY_TOTAL}"),
    "received_value": Measure(ORDERS, RUPEES, f"received::{MONEY_TOTAL}"),
    "otif_rate": Measure(ORDERS, PERCENTAGE, "otif", per="delivered"),
    "on_time_rate": Measure(ORDERS, PERCENTAGE, "on_time", per="delivered"),
    "in_full_rate": Measure(ORDERS, PERCENTAGE, "in_full", per="delivered"),
    "avg_lead_time_days": Measure(ORDERS, ONE_DECIMAL, "lead_days", per="timed"),
    "otif_rate_py": Measure(
        PRIOR_ORDERS, PERCENTAGE, "prior_otif", per="prior_delivered"
    ),
    "otif_change_pts": Measure(
        PRIOR_ORDERS,
        SIGNED_ONE_DECIMAL,
        f"100 * ({_CURRENT_OTIF_SQL} * prior_delivered - {_CURRENT_DELIVERED_SQL} * prior_otif)",
        per=f"{_CURRENT_DELIVERED_SQL} * prior_delivered",
    ),
    "otif_rank": Measure(ORDERS, PLAIN, "supplier_rank::INT"),
    "qty_received": Measure(STOCK, WHOLE_NUMBER, "moved_in"),
    "qty_issued": Measure(STOCK, WHOLE_NUMBER, "moved_out"),
    # These use only each group's latest month with stock movement, so they exclude idle stock.
    "last_month": Measure(STOCK, PLAIN, "latest_month"),
    "closing_stock_qty": Measure(STOCK, WHOLE_NUMBER, "latest_qty"),
    "closing_stock_value": Measure(STOCK, RUPEES, f"latest_value::{MONEY_TOTAL}"),
    # These carry idle stock forward to the last selected calendar month.
    "carried_stock_qty": Measure(CARRIED_STOCK, WHOLE_NUMBER, "carried_qty"),
    "carried_stock_value": Measure(
        CARRIED_STOCK, RUPEES, f"carried_value::{MONEY_TOTAL}"
    ),
}

_ORDER_TOTALS = {
    "lines": "count(*)",
    "delivered": "count(first_receipt_date)",
    "ordered": "sum(order_value)",
    "received": "sum(received_value)",
    "otif": "sum(is_otif)",
    "on_time": "sum(is_on_time)",
    "in_full": "sum(is_in_full)",
    "lead_days": "sum(lead_time_days)",
    "timed": "count(lead_time_days)",
}


def evaluate_measures(
    model: Model,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    *,
    subtotals: bool = False,
    formatted: bool = False,
) -> DataFrame:
    """Return one row per non-empty group, with a column for each of ``measures``.

    A fact table ignores filters on attributes it lacks, and its measures repeat across groupings
    by those attributes. ``subtotals`` adds rollup rows for every prefix of ``by``, with ``level``
    set to the prefix length; they are computed from the underlying data, not from the detail rows'
    measures. ``formatted`` returns display strings instead of numbers.
    """
    filters = filters or {}
    _validate_names("measure", measures, MEASURES)
    _validate_names("attribute", [*by, *filters], ATTRIBUTES)
    sources = {MEASURES[name].source for name in measures}
    if sources & {ORDERS, PRIOR_ORDERS} and sources & {STOCK, CARRIED_STOCK}:
        model = model.matched_once()
    request = _MeasureRequest(model, list(by), filters, subtotals)
    fact_totals = []
    if sources & {ORDERS, PRIOR_ORDERS}:
        fact_totals.append(
            _order_totals(request, with_prior_year=PRIOR_ORDERS in sources)
        )
    if STOCK in sources:
        fact_totals.append(_stock_totals(request))
    if CARRIED_STOCK in sources:
        fact_totals.append(_carry_forward_totals(request))
    totals = _combine_fact_totals(fact_totals, request.groups)
    if "otif_rank" in measures:
        totals = _with_supplier_rank(totals, request)
    to_column = Measure.text if formatted else Measure.value
    return totals.select(
        *request.groups, *(to_column(MEASURES[name]).alias(name) for name in measures)
    )


def sort_for_display(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort by attributes, with month names in calendar order."""
    sort_keys = [month_sort_key(name) if name == "month_name" else name for name in by]
    return df.orderBy(*sort_keys) if sort_keys else df


def rank_by_otif(
    suppliers: DataFrame, rate: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Add a dense ``supplier_rank`` within ``group_cols``. 1 is worst; null rates count as 0."""
    rates_df = checkpoint(suppliers.withColumn("_rate", coalesce(rate, lit(0.0))))
    return dense_rank(rates_df, "_rate", group_cols, "supplier_rank").drop("_rate")


@dataclass(frozen=True)
class _MeasureRequest:
    model: Model
    by: list[str]
    filters: Filters
    subtotals: bool

    @property
    def groups(self) -> list[str]:
        return ["level", *self.by] if self.subtotals else self.by

    def uses(self, attributes: Sequence[str]) -> list[str]:
        return [name for name in attributes if name in self.by or name in self.filters]

    def groups_in(self, df: DataFrame) -> list[str]:
        return [name for name in self.groups if name in df.columns]

    def filtered(self, df: DataFrame) -> DataFrame:
        """Apply the filters whose attributes are present in ``df``."""
        for name, criterion in self.filters.items():
            if name in df.columns:
                df = df.filter(_build_filter_condition(col(name), criterion))
        return df

    def summed(
        self, df: DataFrame, agg_exprs: Mapping[str, str], *extra_group_cols: str
    ) -> DataFrame:
        """Filter ``df`` and compute additive ``agg_exprs`` per group and ``extra_group_cols``."""
        aggregates = (expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        group_cols = self.groups_in(df)
        detail_df = (
            self.filtered(df).groupBy(*group_cols, *extra_group_cols).agg(*aggregates)
        )
        if not self.subtotals:
            return detail_df
        rollup_keys = {
            name: when(col("level") > self.by.index(name), col(name))
            for name in group_cols
        }
        levels_df = detail_df.withColumn(
            "level", expr(f"explode(sequence(0, {len(self.by)}))")
        )
        grand_total_placeholder = self.model.spark.sql("SELECT 0 AS level")
        return (
            union_by_name([levels_df.withColumns(rollup_keys), grand_total_placeholder])
            .groupBy("level", *group_cols, *extra_group_cols)
            .agg(*(expr(f"sum({name}) AS {name}") for name in agg_exprs))
        )


def _build_filter_condition(attribute: Column, criterion: object) -> Column:
    if callable(criterion):
        return criterion(attribute)
    values = (
        list(criterion)
        if isinstance(criterion, (list, tuple, set, frozenset))
        else [criterion]
    )
    condition = attribute.isin([value for value in values if value is not None])
    return condition | attribute.isNull() if None in values else condition


def _validate_names(
    kind: str, names: Sequence[str], valid_names: Sequence[str] | Mapping
) -> None:
    unknown = [name for name in names if name not in valid_names]
    if unknown:
        raise ValueError(f"Unknown {kind} {unknown}; choose from {list(valid_names)}")


def _order_totals(request: _MeasureRequest, with_prior_year: bool) -> DataFrame:
    """Aggregate order lines, optionally computing prior-year totals in the same pass.

    For prior-year totals, each line is duplicated with its date shifted forward one year. The shift
    is applied before date filters and both dates must be within the calendar, so a partially
    covered year is compared with the same period of the previous year.
    """
    model = request.model
    lines = model.order_lines(*request.uses(SHARED_ATTRIBUTES + SUPPLIER_ATTRIBUTES))
    lines = lines.filter(_order_date_bounds(request, with_prior_year))
    if with_prior_year:
        date_shift_sql = "stack(2, false, order_date, true, add_months(order_date, 12)) AS (is_prior, day)"
        in_calendar = model.calendar.covers
        is_comparable = in_calendar(col("order_date")) & in_calendar(col("day"))
        lines = lines.selectExpr("*", date_shift_sql).filter(
            ~col("is_prior") | is_comparable
        )
    else:
        lines = lines.selectExpr("*", "false AS is_prior", "order_date AS day")
    date_cols = request.uses(DATE_ATTRIBUTES)
    if date_cols:
        day = when(model.calendar.covers(col("day")), col("day"))
        attributes = model.calendar.attributes(day)
        lines = lines.withColumns({name: attributes[name] for name in date_cols})
    agg_exprs = {
        name: f"{sql} FILTER (WHERE NOT is_prior)"
        for name, sql in _ORDER_TOTALS.items()
    }
    for name in ("delivered", "otif"):
        agg_exprs[f"prior_{name}"] = f"{_ORDER_TOTALS[name]} FILTER (WHERE is_prior)"
    return request.summed(lines, agg_exprs)


def _order_date_bounds(request: _MeasureRequest, with_prior_year: bool) -> Column:
    """Build an ``order_date`` range predicate covering every line the date filters can match.

    Filters on fiscal year or month name cannot be pushed down, but date ranges allow file skipping.
    """
    if not set(request.filters) & set(DATE_ATTRIBUTES):
        return lit(True)
    spark = request.model.spark
    out_of_calendar_df = spark.sql("SELECT NULL::DATE AS date")
    days = request.filtered(
        union_by_name([request.model.calendar.days(spark), out_of_calendar_df])
    )
    start, end, matches_null = days.selectExpr(
        "min(date)", "max(date)", "any(date IS NULL)"
    ).first()
    if matches_null:
        return lit(True)
    start, end = (lit(day).cast("date") for day in (start, end))
    predicate = col("order_date").between(start, end)
    if with_prior_year:
        # Extend by one day, because 29 February maps to 28 February of the following year.
        prior_year_bounds = add_months(start, -12), date_add(add_months(end, -12), 1)
        predicate |= col("order_date").between(*prior_year_bounds)
    return predicate


def _monthly_stock(
    request: _MeasureRequest, stock_df: DataFrame, *amount_cols: str
) -> DataFrame:
    """Sum stock by group and ``_month``, encoding a null month as 0 so that it sorts first."""
    stock_df = stock_df.withColumnRenamed("year_month", STOCK_MONTH)
    stock_df = stock_df.withColumn("_month", expr(f"coalesce({STOCK_MONTH}, 0)"))
    agg_exprs = {
        name: f"sum({name})" for name in ("closing_qty", "closing_value", *amount_cols)
    }
    return request.summed(stock_df, agg_exprs, "_month")


def _stock_totals(request: _MeasureRequest) -> DataFrame:
    stock_df = request.model.stock_months(*request.uses(SHARED_ATTRIBUTES))
    monthly_totals = _monthly_stock(request, stock_df, "qty_in", "qty_out")
    return monthly_totals.groupBy(*request.groups_in(monthly_totals)).agg(
        expr("sum(qty_in) AS moved_in"),
        expr("sum(qty_out) AS moved_out"),
        expr("nullif(max(_month), 0) AS latest_month"),
        expr("max_by(closing_qty, _month) AS latest_qty"),
        expr("max_by(closing_value, _month) AS latest_value"),
    )


def _carry_forward_totals(request: _MeasureRequest) -> DataFrame:
    model = request.model
    attributes = request.uses(SHARED_ATTRIBUTES)
    balances = carry_forward_balances(
        model.stock_months(*attributes), attributes, model.calendar
    )
    monthly_totals = _monthly_stock(request, balances)
    return monthly_totals.groupBy(*request.groups_in(monthly_totals)).agg(
        expr("max_by(closing_qty, _month) AS carried_qty"),
        expr("max_by(closing_value, _month) AS carried_value"),
    )


def _combine_fact_totals(
    fact_totals: Sequence[DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    """Combine fact totals into one row per group. Coarser-grained totals repeat across groups."""
    full_grain_dfs = [df for df in fact_totals if set(group_cols) <= set(df.columns)]
    if not full_grain_dfs:
        raise ValueError(
            f"None of the measures can be grouped by all of {list(group_cols)}"
        )
    totals = union_by_name(full_grain_dfs)
    if len(full_grain_dfs) > 1:
        aggregates = (
            F.max(name).alias(name) for name in totals.columns if name not in group_cols
        )
        totals = totals.groupBy(*group_cols).agg(*aggregates)

    def join_coarse_totals(df: DataFrame, coarse_df: DataFrame) -> DataFrame:
        join_keys = [name for name in group_cols if name in coarse_df.columns]
        if join_keys:
            return skew_join(df, coarse_df, join_keys, "left", nulls_match=True)
        grand_totals = coarse_df.select(struct("*")).scalar()
        return df.withColumn("_overall", grand_totals).select("*", "_overall.*")

    return reduce(
        join_coarse_totals,
        (df for df in fact_totals if df not in full_grain_dfs),
        totals,
    )


def _with_supplier_rank(totals: DataFrame, request: _MeasureRequest) -> DataFrame:
    """Rank single-supplier rows against all selected suppliers; other rows get a null rank."""
    suppliers = request.filtered(request.model.members(SUPPLIER, ()))
    supplier_count = suppliers.agg(count_distinct("supplier_code")).scalar()
    if "supplier_code" not in request.by:
        return totals.withColumn("supplier_rank", when(supplier_count == 1, 1))
    partition_cols = [name for name in request.groups if name != "supplier_code"]
    totals = checkpoint(totals.withColumn("_listed", lit(True)))
    # Selected suppliers missing from a group all tie at rate 0, so one placeholder row is enough.
    placeholders = (
        totals.groupBy(*partition_cols)
        .count()
        .filter(col("count") < supplier_count)
        .drop("count")
    )
    return (
        rank_by_otif(
            union_by_name([totals, placeholders]),
            MEASURES["otif_rate"].value(),
            partition_cols,
        )
        .filter("_listed")
        .withColumn(
            "supplier_rank", expr("if(supplier_code IS NULL, NULL, supplier_rank)")
        )
    )
