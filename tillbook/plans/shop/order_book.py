"""Place order batches, updating orders, items and stock atomically."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import filter_by_keys
from tillbook.plans.shop.batches import (
    ACCEPTED,
    OrderBatches,
    resolve_batch_outcomes,
    lower_stock,
)
from tillbook.plans.shop.tables import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Shop,
    read_shop,
    rejected_name,
)
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.versions import Change, Version

_OUTCOMES_TABLE = "batch_outcomes"


@dataclass(frozen=True)
class OrderBook:
    """The shop's state after all batches placed so far, stored in a separate directory.

    The initial tables in `opening` are never modified. Each `place` is a single commit that also
    records its batch outcomes, so a batch resubmitted after an interruption or retry is skipped.
    Assumes a single writer at a time.
    """

    opening: Shop
    version: Version

    @classmethod
    def open(cls, initial_shop: Shop, book_dir: str) -> "OrderBook":
        """Open the latest commit in `book_dir`, or start from `initial_shop` if there is none."""
        return cls(
            initial_shop, Version.latest(initial_shop.orders.sparkSession, book_dir)
        )

    def is_new(self) -> bool:
        """Return True if nothing has been committed yet."""
        return _OUTCOMES_TABLE not in self.version

    def shop(self) -> Shop:
        """Return the current snapshot of the shop's tables."""
        if self.is_new():
            return self.opening
        return self.opening._replace(
            products=self._products.read(self.version),
            orders=self.version.read(ORDERS.name),
            order_items=self.version.read(ORDER_ITEMS.name),
        )

    def outcomes(self) -> DataFrame:
        """Return one row per processed batch: batch_id, outcome, n_orders and n_items."""
        return self.version.read(_OUTCOMES_TABLE)

    def rejected(self) -> OrderBatches:
        """Return the rows of rejected batches as submitted, each with its batch's `reason`."""
        return OrderBatches(
            *(self.version.read(rejected_name(spec)) for spec in (ORDERS, ORDER_ITEMS))
        )

    def place(self, batches: OrderBatches, run_date: date | None = None) -> "OrderBook":
        """Apply any unprocessed batches and return the updated order book."""
        with scratch_scope(self.version.spark):
            batches = self._unseen(batches)
            with_defaults = batches.completed(run_date)
            outcomes = materialize(
                resolve_batch_outcomes(self._near(batches), with_defaults),
                "batch-outcomes",
            )
            if not self.is_new() and outcomes.isEmpty():
                return self
            accepted = with_defaults.joined(_filter_accepted(outcomes))
            new_version = self.version.commit(
                self._add_rows(accepted),
                self._take_stock(accepted.items),
                _build_audit_change(batches, outcomes),
            )
            return OrderBook(self.opening, new_version)

    def read_back(self, batches: OrderBatches) -> DataFrame:
        """Look up the accepted orders from `batches` in the stored table by order_id."""
        accepted_orders = batches.joined(_filter_accepted(self.outcomes())).orders
        stored = filter_by_keys(self.shop().orders, batches.orders, "order_id")
        return accepted_orders.select("order_id", "batch_id").join(
            stored, "order_id", "left"
        )

    @property
    def _products(self) -> KeyedTable:
        return KeyedTable(
            self.version.spark, self.version.root, PRODUCTS.name, ["product_id"]
        )

    def _near(self, batches: OrderBatches) -> Shop:
        """Return the shop without orders and items whose ids are below the batches' minimum ids.

        Ids mostly increase, so the lower bound lets scans skip nearly all earlier commits.
        """
        shop = self.shop()
        if self.is_new():
            return shop

        def prune_below_min_key(
            stored: DataFrame, incoming: DataFrame, key: str
        ) -> DataFrame:
            return stored.filter(
                F.col(key) >= F.lit(incoming.agg(F.min(key)).first()[0])
            )

        return shop._replace(
            orders=prune_below_min_key(shop.orders, batches.orders, ORDERS.primary_key),
            order_items=prune_below_min_key(
                shop.order_items, batches.items, ORDER_ITEMS.primary_key
            ),
        )

    def _unseen(self, batches: OrderBatches) -> OrderBatches:
        if self.is_new():
            return batches

        def filter_unprocessed(df: DataFrame) -> DataFrame:
            # The lower bound lets the scan skip the order book's older commits.
            is_recent = F.col("batch_id") >= df.agg(F.min("batch_id")).scalar()
            processed = self.outcomes().filter(is_recent)
            return materialize(
                df.join(processed, "batch_id", "left_anti"), "unseen-batches"
            )

        return OrderBatches(
            filter_unprocessed(batches.orders), filter_unprocessed(batches.items)
        )

    def _add_rows(self, accepted: OrderBatches) -> Change:
        """Plan the append of new orders and items. The first commit includes the initial rows."""
        new_rows = {
            ORDERS.name: accepted.orders.select(*ORDERS.schema.names),
            ORDER_ITEMS.name: accepted.items.select(*ORDER_ITEMS.schema.names),
        }
        if not self.is_new():
            return Change(new_rows)
        initial_tables = self.opening._asdict()
        return Change(
            {
                name: initial_tables[name].unionByName(df)
                for name, df in new_rows.items()
            }
        )

    def _take_stock(self, items: DataFrame) -> Change:
        """Plan the stock decrement. After the first commit, only the products sold are upserted."""
        products = self.shop().products
        if not self.is_new():
            products = products.join(
                items.select("product_id").distinct(), "product_id"
            )
        updated_products = lower_stock(products, items).drop("units_ordered")
        return self._products.plan_upsert(self.version, updated_products)


def place_pending_orders(
    spark: SparkSession,
    shop_dir: str,
    book_dir: str,
    run_date: date | None = None,
    batches_dir: str | None = None,
) -> OrderBook:
    """Place the pending batches and verify that the accepted orders can be read back by key.

    Batches are read from `batches_dir`, which defaults to `shop_dir`, where the initial tables are.
    """
    batches = OrderBatches.read(spark, batches_dir or shop_dir)
    book = OrderBook.open(read_shop(spark, shop_dir), book_dir).place(batches, run_date)
    if n_missing := book.read_back(batches).filter(F.col("status").isNull()).count():
        raise ValueError(
            f"{n_missing} orders of accepted batches are not in {book_dir}. "
            "A batch_id that was placed before must not be used for other orders."
        )
    return book


def _build_audit_change(batches: OrderBatches, outcomes: DataFrame) -> Change:
    """Build the change that records batch outcomes and the rows of rejected batches."""
    reasons = outcomes.select("batch_id", F.col("outcome").alias("reason"))
    orders, items = batches.joined(reasons.filter(F.col("reason") != ACCEPTED))
    rejected = {rejected_name(ORDERS): orders, rejected_name(ORDER_ITEMS): items}
    return Change({_OUTCOMES_TABLE: outcomes, **rejected})


def _filter_accepted(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == ACCEPTED)
