"""Shared building blocks: loading each feed and cutting the lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ventaflow.operators.lookup import BROADCAST_MAX_BYTES, estimated_bytes, mark_small
from ventaflow.plans import sql_fragments as frag
from ventaflow.session import suit_sales_lines
from ventaflow.sources import lookup_sheet as sheet
from ventaflow.sources.extracts import load_extract, load_lines
from ventaflow.sources.tables import read_table
from ventaflow.spec import DIRECT, PURCHASES, STREET, FeedSpec


def raw(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    suit_sales_lines(spark)
    return read_table(spark, folder, spec.table)


def loaded(spark: SparkSession, folder: str, spec: FeedSpec, columns: Sequence[str] | None = None) -> DataFrame:
    return load_extract(raw(spark, folder, spec), spec, columns)


def lines(spark: SparkSession, folder: str, spec: FeedSpec, decimals: bool = False) -> DataFrame:
    """Typed data lines that may hold copies, for ``sum_lines``."""
    return load_lines(raw(spark, folder, spec), spec, decimals)


def load_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases data lines, once each, with typed codes, month and amounts."""
    return loaded(spark, folder, PURCHASES)


def load_direct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Direct sales data lines, once each, typed."""
    return loaded(spark, folder, DIRECT)


def load_street_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Street (sell-out) data lines, once each, typed."""
    return loaded(spark, folder, STREET)


class Lookups:
    """The five lookups of one lookup sheet, each cut when first used.

    Each lookup holds at most the sheet's lines and a few of its columns, so
    one size check of the sheet itself bounds all five: when the sheet is
    small enough to broadcast, so is every lookup cut from it.
    """

    def __init__(self, sheet_df: DataFrame):
        self.sheet = sheet_df

    @cached_property
    def _small(self) -> bool:
        size = estimated_bytes(self.sheet)
        return size is not None and size <= BROADCAST_MAX_BYTES

    def _bounded(self, df: DataFrame) -> DataFrame:
        return mark_small(df) if self._small else df

    @cached_property
    def products(self) -> DataFrame:
        return self._bounded(sheet.products(self.sheet))

    @cached_property
    def shop_types(self) -> DataFrame:
        return self._bounded(sheet.shop_types(self.sheet))

    @cached_property
    def formats(self) -> DataFrame:
        return self._bounded(sheet.formats(self.sheet))

    @cached_property
    def recodes(self) -> DataFrame:
        return self._bounded(sheet.agent_recodes(self.sheet))

    @cached_property
    def customers(self) -> DataFrame:
        return self._bounded(sheet.customers(self.sheet))

    @classmethod
    def from_sheet(cls, s: DataFrame) -> Lookups:
        return cls(s)


def lookup_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_sheet")


def lookups(spark: SparkSession, folder: str) -> Lookups:
    return Lookups.from_sheet(lookup_sheet(spark, folder))


def lookup_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product block: one mapping per product key, first sheet line winning."""
    return sheet.products(lookup_sheet(spark, folder))


def lookup_shop_types(spark: SparkSession, folder: str) -> DataFrame:
    """Shop-type block: transformed channel, sub-channel and segment."""
    return sheet.shop_types(lookup_sheet(spark, folder))


def lookup_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Store-format block: five transformed attributes per original format."""
    return sheet.formats(lookup_sheet(spark, folder))


def lookup_agent_recodes(spark: SparkSession, folder: str) -> DataFrame:
    """Agent recode block: replacement code per retired code."""
    return sheet.agent_recodes(lookup_sheet(spark, folder))


def lookup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer block: name and sales office per agent code."""
    return sheet.customers(lookup_sheet(spark, folder))


# ---- DuckDB statements of what the queries above return ------------------

LOAD_PURCHASES_SQL = frag.statement([], "SELECT * FROM load_purchases")
LOAD_DIRECT_SALES_SQL = frag.statement([], "SELECT * FROM load_direct_sales")
LOAD_STREET_SALES_SQL = frag.statement([], "SELECT * FROM load_street_sales")
LOOKUP_PRODUCTS_SQL = frag.statement([], "SELECT * FROM lk_products")
LOOKUP_SHOP_TYPES_SQL = frag.statement([], "SELECT * FROM lk_shop_types")
LOOKUP_FORMATS_SQL = frag.statement([], "SELECT * FROM lk_formats")
LOOKUP_AGENT_RECODES_SQL = frag.statement([], "SELECT * FROM lk_recodes")
LOOKUP_CUSTOMERS_SQL = frag.statement([], "SELECT * FROM lk_customers")
