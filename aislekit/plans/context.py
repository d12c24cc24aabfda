"""Lazy wiring of the raw, cleaned and feature layers for one input folder.

Each property builds its DataFrame once and reuses it, so a job that needs
both user and product features plans the shared steps only once.

Several reports branch off the same intermediate tables (the basket table at
(order, product) grain and the shopper-by-product table).  Catalyst prunes
each branch differently, so identical sub-plans are not shared and every
branch would rescan and rejoin the line table.  With ``materialize`` those
two intermediates are written once to the shared workspace and read back, so
the lines are scanned, joined and shuffled once per job.  The second is
stored in buckets by shopper, so that no step per shopper shuffles it again.  Jobs that read them
once leave it off.  Per-product tables are always stored: they are small, and
Spark then knows their size when it chooses how to join them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators import cleaning, features
from aislekit.session import dealt_by, lookup, parts_for, stored, stored_by
from aislekit.sources import raw


class RetailData:
    """Raw exports in ``data_dir`` and every layer derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str | None, rfm_cuts: dict | None = None,
                 frames: dict[str, DataFrame] | None = None, materialize: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.rfm_cuts = rfm_cuts or {}
        self.frames = dict(frames or {})
        self.materialize = materialize

    def shared(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` itself, or a stored copy of it when materializing."""
        return stored(df, name) if self.materialize else df

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], **kw) -> "RetailData":
        """Layers over raw tables given as DataFrames (for example stored stream
        output), keyed by raw table name; ``lines`` may replace the two line tables."""
        return cls(spark, None, frames=frames, **kw)

    # raw layer
    def raw(self, name: str, with_line_key: bool = False) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return raw.read_raw(self.spark, self.data_dir, name, with_line_key=with_line_key)

    @cached_property
    def orders(self) -> DataFrame:
        return self.raw("grocery_orders")

    @cached_property
    def lines(self) -> DataFrame:
        """Prior and train lines, repeats kept."""
        if "lines" in self.frames:
            return self.frames["lines"]
        return raw.read_order_lines(self.spark, self.data_dir)

    @cached_property
    def lines_keyed(self) -> DataFrame:
        """Prior and train lines with a stable ``line_key`` (reads file metadata)."""
        return raw.read_order_lines(self.spark, self.data_dir, with_line_key=True)

    # cleaned layer
    @cached_property
    def orders_cleaned(self) -> DataFrame:
        return cleaning.clean_orders(self.orders)

    @cached_property
    def products_enriched(self) -> DataFrame:
        return stored(cleaning.enrich_products(self.raw("products"), self.raw("aisles"), self.raw("departments")),
                      "catalogue")

    @cached_property
    def catalogue(self) -> DataFrame:
        """The enriched products, to be joined to lines and to shoppers' products."""
        return lookup(self.products_enriched)

    @cached_property
    def shelves(self) -> DataFrame:
        """Each product's aisle and department ids, to be joined to lines that need no names."""
        return lookup(self.products_enriched.select("product_id", "aisle_id", "department_id"))

    @cached_property
    def order_stats(self) -> DataFrame:
        return cleaning.user_order_stats(self.orders_cleaned)

    @cached_property
    def user_order_history(self) -> DataFrame:
        return cleaning.user_order_history(self.orders_cleaned, self.order_stats)

    @cached_property
    def lines_enriched_keyed(self) -> DataFrame:
        """Enriched lines plus ``line_key`` for seeded line-level sampling."""
        return cleaning.enrich_order_lines(self.lines_keyed, self.orders_cleaned, self.catalogue,
                                           keep=(raw.LINE_KEY,))

    @cached_property
    def lines_enriched(self) -> DataFrame:
        return cleaning.enrich_order_lines(self.lines, self.orders_cleaned, self.catalogue)

    @cached_property
    def lines_placed(self) -> DataFrame:
        """Enriched lines without names, or the stored ones if the job has them."""
        if "lines_enriched" in self.__dict__:
            return self.lines_enriched
        return cleaning.enrich_order_lines(self.lines, self.orders_cleaned, self.shelves)

    # feature layer
    @cached_property
    def order_products(self) -> DataFrame:
        return self.shared(features.order_product_facts(self.lines_placed), "basket_items")

    @cached_property
    def baskets(self) -> DataFrame:
        return features.order_baskets(self.order_products)

    @cached_property
    def shopper_parts(self) -> int | None:
        """In how many parts lines are dealt out by shopper, if not left to Spark."""
        return parts_for(self.spark, self.lines.count())

    @cached_property
    def user_products(self) -> DataFrame:
        # Stored baskets are used if the job has them, but not stored for this one reader.
        if "order_products" in self.__dict__:
            pairs = features.user_product_facts(dealt_by(self.order_products, "user_id", self.shopper_parts), by_shopper=True)
        else:
            lines = dealt_by(self.lines_placed, "user_id", self.shopper_parts)
            items = features.order_product_facts(lines, ("user_id", "order_id"))
            pairs = features.user_product_facts(items, by_shopper=True)
        return stored_by(pairs, "shopper_products", "user_id", self.shopper_parts) if self.materialize else pairs

    @cached_property
    def user_line_stats(self) -> DataFrame:
        names = self.products_enriched.select("product_id", "department_name", "aisle_name", "aisle_id", "department_id")
        return features.user_line_stats(self.user_products, lookup(names))

    @cached_property
    def rfm_scored(self) -> DataFrame:
        return features.rfm_scores(self.order_stats, self.user_line_stats, **self.rfm_cuts)

    @cached_property
    def user_rfm_segments(self) -> DataFrame:
        return features.user_rfm_segments(self.rfm_scored)

    @cached_property
    def user_features(self) -> DataFrame:
        return features.user_features(self.rfm_scored)

    @cached_property
    def product_features(self) -> DataFrame:
        return stored(features.product_features(self.user_products, self.catalogue), "product_features")

    @cached_property
    def user_product_features(self) -> DataFrame:
        names = self.product_features.select("product_id", "product_name", "aisle_name", "department_name", "product_reorder_rate")
        return features.user_product_features(self.user_products, lookup(names))
