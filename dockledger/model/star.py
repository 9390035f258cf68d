"""Unified access to the tables of one load, whether stored or derived on demand."""

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.numbers import money
from dockledger.model import inventory, receipts, silver
from dockledger.model.dimensions import (
    ITEM,
    ORDER_DIMENSIONS,
    STOCK_DIMENSIONS,
    SUPPLIER,
    WAREHOUSE,
    Calendar,
    Dimension,
)
from dockledger.model.order_lines import compute_line_measures, aggregate_receipts
from dockledger.operators.fusion import break_codegen_fusion
from dockledger.operators.joins import skew_join
from dockledger.operators.stacking import union_by_name
from dockledger.schemas import ROLLUP, STOCK_CODES, STOCK_KEYS, get_column_names
from dockledger.session import run_concurrently
from dockledger.sources.extracts import BronzeExtracts
from dockledger.sources.lake import Lake
from dockledger.sources.scratch import materialize

RECEIPT_TABLES = ("silver_goods_receipts", "silver_receipts_quarantine")

_MATCHED_RECEIPTS = "matched receipts"
_FACT_TERMS = ("promised_date", "item_code")
_DIMENSION_KEYS = [dimension.key for dimension in ORDER_DIMENSIONS]


class MissingTableError(KeyError):
    """Raised when a table is unavailable, e.g. any non-gold table in a published lake."""


class Model:
    """The bronze, silver and gold tables of a load, accessed as ``model[name]``.

    Tables present in ``tables`` are read from there. All others are derived from their upstream
    tables, so the same report can run on a stored `Lake` or directly on raw extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        calendar: Calendar | None = None,
    ):
        self.spark = spark
        self._tables = tables
        self._calendar = calendar
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> "Model":
        """Create a model that derives every table from the raw extracts in ``folder``."""
        return cls(spark, BronzeExtracts(spark, folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Model":
        """Create a model from the lake in ``folder``, falling back to the raw extracts there."""
        return cls(spark, Lake(spark, folder) or BronzeExtracts(spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if name not in _TABLE_BUILDERS:
            raise MissingTableError(
                f"{name} is not among the model's tables and cannot be derived"
            )
        if name not in self._derived:
            self._derived[name] = _TABLE_BUILDERS[name](self)
        return self._derived[name]

    def select(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return the named tables, building any dimensions that need keys concurrently."""
        dim_tables = (
            dimension.table
            for dimension in ORDER_DIMENSIONS
            if dimension.table in names
        )
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in dim_tables)
        )
        return {name: self[name] for name in names}

    @property
    def calendar(self) -> Calendar:
        """The supplied calendar, falling back to the stored ``dim_date`` and then the default."""
        if self._calendar is None:
            has_dim_date = "dim_date" in self._tables
            self._calendar = (
                Calendar.of(self["dim_date"]) if has_dim_date else Calendar()
            )
        return self._calendar

    def assessed_once(self) -> "Model":
        """Return a model whose two receipt tables share one materialized validation pass."""
        if all(name in self._tables for name in RECEIPT_TABLES):
            return self
        bronze = self["bronze_goods_receipts"]
        orders = self["silver_purchase_orders"]
        return self._with(
            dict(zip(RECEIPT_TABLES, receipts.split_receipts(bronze, orders)))
        )

    def ranked_once(self) -> "Model":
        """Return a model with the accepted receipts materialized for repeated reads."""
        name = "silver_goods_receipts"
        if name in self._tables:
            return self
        bronze = self["bronze_goods_receipts"]
        orders = self["silver_purchase_orders"]
        deduplicated = receipts.materialize_validation(
            receipts.assess_first_copies(bronze, orders)
        )
        return self._with({name: receipts.select_accepted_receipts(deduplicated)})

    def matched_once(self) -> "Model":
        """Return a model that joins receipts to order lines only once when deriving both facts."""
        if "fact_po_line" in self._tables or "fact_inventory_monthly" in self._tables:
            return self
        matches = self.receipt_matches(*_FACT_TERMS).drop("receipt_id", "receipt_ts")
        return self._with({_MATCHED_RECEIPTS: materialize(matches)})

    def receipt_matches(self, *order_cols: str) -> DataFrame:
        """Return accepted receipts with their order line's ``order_cols``, weighted by ``pairs``."""
        if _MATCHED_RECEIPTS in self._tables and set(order_cols) <= set(_FACT_TERMS):
            return self._tables[_MATCHED_RECEIPTS]
        orders = self["silver_purchase_orders"]
        if "silver_goods_receipts" in self._tables:
            return receipts.match_receipts(
                self["silver_goods_receipts"], orders, *order_cols
            )
        return receipts.match_raw_receipts(
            self["bronze_goods_receipts"], orders, *order_cols
        )

    def receipt_rollup(self) -> DataFrame:
        """Return received quantities and the first and last receipt date for each order line."""
        if ROLLUP in self._tables:
            return self._tables[ROLLUP]
        return aggregate_receipts(self.receipt_matches("promised_date"))

    def movements(self, *order_cols: str) -> DataFrame:
        """Return all stock movements, ready to sum; inbound rows include ``order_cols``."""
        inbound = inventory.get_inbound_movements(
            self.receipt_matches("item_code", *order_cols), *order_cols
        )
        return union_by_name(
            [inbound, inventory.get_outbound_movements(self["silver_stock_issues"])]
        )

    def order_lines(self, *attributes: str) -> DataFrame:
        """Return ``fact_po_line`` with the given dimension attributes in place of its keys."""
        if "fact_po_line" in self._tables:
            lines = self._attach_by_key(
                self["fact_po_line"], ORDER_DIMENSIONS, attributes
            )
        else:
            # Join dimensions first, so that filters on them reduce the input to the receipts join.
            orders = break_codegen_fusion(self["silver_purchase_orders"])
            orders = self._attach_by_code(orders, ORDER_DIMENSIONS, attributes)
            lines = compute_line_measures(orders, self.receipt_rollup())
        return lines.selectExpr(*attributes, *_non_key_columns("fact_po_line"))

    def stock_months(self, *attributes: str) -> DataFrame:
        """Return ``fact_inventory_monthly`` with the given dimension attributes in place of its
        keys, plus ``next_month``, the next month with a movement for the same item and warehouse.
        """
        if "fact_inventory_monthly" in self._tables:
            months = inventory.with_next_month(
                self["fact_inventory_monthly"], STOCK_KEYS
            )
            months = self._attach_by_key(months, STOCK_DIMENSIONS, attributes)
        else:
            months = inventory.aggregate_monthly_movements(self.movements())
            months = inventory.with_closing_qty(months, STOCK_CODES)
            months = inventory.with_next_month(months, STOCK_CODES)
            months = self._attach_by_code(
                months, STOCK_DIMENSIONS, [*attributes, "unit_cost"]
            )
            months = months.withColumn(
                "closing_value", money("closing_qty", "unit_cost")
            )
        measures = _non_key_columns("fact_inventory_monthly")
        return months.selectExpr(*attributes, *measures, "next_month")

    def members(self, dimension: Dimension, attributes: Sequence[str]) -> DataFrame:
        """Return a dimension's rows, generating surrogate keys only if ``attributes`` needs them."""
        use_dim_table = dimension.key in attributes or dimension.table in self._tables
        return self[dimension.table if use_dim_table else dimension.master]

    def _with(self, tables: Mapping[str, DataFrame]) -> "Model":
        return Model(self.spark, ChainMap(tables, self._tables), self._calendar)

    def _attach_by_key(
        self,
        fact: DataFrame,
        dimensions: Sequence[Dimension],
        attributes: Sequence[str],
    ) -> DataFrame:
        for dimension in dimensions:
            dim_cols = [
                name
                for name in get_column_names(dimension.master)
                if name in attributes
            ]
            if dim_cols:
                dim_df = self[dimension.table].selectExpr(dimension.key, *dim_cols)
                fact = skew_join(fact, dim_df, [dimension.key])
        return fact

    def _attach_by_code(
        self, df: DataFrame, dimensions: Sequence[Dimension], attributes: Sequence[str]
    ) -> DataFrame:
        """Join on natural keys. Unknown or null codes drop rows; duplicate master codes fan out."""
        lookups = (
            partial(self.members, dimension, attributes) for dimension in dimensions
        )
        for dimension, dim_df in zip(
            dimensions, run_concurrently(self.spark, *lookups)
        ):
            dim_cols = [
                name
                for name in dimension.columns
                if name in (*attributes, dimension.code)
            ]
            df = skew_join(df, dim_df.selectExpr(*dim_cols), [dimension.code])
        return df


def _non_key_columns(fact_name: str) -> list[str]:
    return [name for name in get_column_names(fact_name) if name not in _DIMENSION_KEYS]


def _build_goods_receipts(model: Model) -> DataFrame:
    bronze = model["bronze_goods_receipts"]
    orders = model["silver_purchase_orders"]
    return receipts.select_accepted_receipts(
        receipts.assess_first_copies(bronze, orders)
    )


def _build_quarantine(model: Model) -> DataFrame:
    bronze = model["bronze_goods_receipts"]
    orders = model["silver_purchase_orders"]
    assessed = receipts.assess_receipts(bronze, orders)
    return receipts.quarantined_receipts(
        materialize(receipts.filter_rejected_receipts(assessed))
    )


def _build_order_fact(model: Model) -> DataFrame:
    return model.order_lines(*_DIMENSION_KEYS).selectExpr(
        *get_column_names("fact_po_line")
    )


def _build_inventory_fact(model: Model) -> DataFrame:
    return model.stock_months(*STOCK_KEYS).selectExpr(
        *get_column_names("fact_inventory_monthly")
    )


_TABLE_BUILDERS: Mapping[str, Callable[[Model], DataFrame]] = {
    "silver_items": lambda model: silver.clean_items(model["bronze_items"]),
    "silver_suppliers": lambda model: silver.clean_suppliers(model["bronze_suppliers"]),
    "silver_warehouses": lambda model: silver.clean_warehouses(
        model["bronze_warehouses"]
    ),
    "silver_purchase_orders": lambda model: silver.clean_orders(
        model["bronze_purchase_orders"]
    ),
    "silver_stock_issues": lambda model: silver.clean_issues(
        model["bronze_stock_issues"]
    ),
    "silver_goods_receipts": _build_goods_receipts,
    "silver_receipts_quarantine": _build_quarantine,
    "dim_date": lambda model: model.calendar.days(model.spark),
    "dim_item": lambda model: ITEM.build(model[ITEM.master]),
    "dim_supplier": lambda model: SUPPLIER.build(model[SUPPLIER.master]),
    "dim_warehouse": lambda model: WAREHOUSE.build(model[WAREHOUSE.master]),
    "fact_po_line": _build_order_fact,
    "fact_inventory_monthly": _build_inventory_fact,
}
