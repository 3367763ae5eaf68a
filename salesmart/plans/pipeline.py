"""The warehouse's logical pipeline, from raw inputs to fact tables, built lazily.

``Pipeline`` names every intermediate table once. Each attribute is a lazy
DataFrame computed on first use and then shared, so a job that needs both the
sales rows and the fact tables plans them from the same nodes, and Spark can
reuse the exchanges they have in common.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from salesmart.operators import dimensions as D
from salesmart.operators import facts as FT
from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.session import sent_if_few, staged
from salesmart.sources.tables import Inputs


class Pipeline:
    """Lazily derived tables of one load over ``inputs``."""

    def __init__(self, inputs: Inputs, match_price: bool = True, flagged: DataFrame | None = None):
        """``flagged`` may supply already validated lines (for example a staged
        copy), in which case the load rules are not evaluated again."""
        self.inputs = inputs
        self.match_price = match_price
        if flagged is not None:
            self.__dict__["flagged"] = flagged

    @cached_property
    def listed(self) -> DataFrame:
        return Q.listed_lines(self.inputs.txn_rows, self.inputs.file_manifest)

    @cached_property
    def flagged(self) -> DataFrame:
        """Listed lines with their broken rules, staged once: every dimension,
        the sales rows and the rejects are derived from it."""
        return staged(Q.flag_lines(self.listed), "flagged-lines")

    @cached_property
    def rejects(self) -> DataFrame:
        return Q.rejected_lines(self.flagged)

    @cached_property
    def accepted(self) -> DataFrame:
        return Q.accepted_lines(self.flagged)

    @cached_property
    def products(self) -> DataFrame:
        """Staged, so that joins know how small it is and do not shuffle the lines; the same holds
        for customers and countries."""
        return staged(D.dim_products(self.accepted), "products")

    @cached_property
    def first_lines(self) -> DataFrame:
        """The few lines that decide on countries and customers, staged once for both."""
        return staged(D.first_lines_by_country(self.accepted), "first-lines")

    @cached_property
    def countries(self) -> DataFrame:
        return staged(D.dim_countries(self.first_lines), "countries")

    @cached_property
    def customers(self) -> DataFrame:
        return staged(D.dim_customers(self.first_lines, self.countries), "customers")

    @cached_property
    def reps(self) -> DataFrame:
        return D.dim_reps(self.inputs.rep_roster)

    @cached_property
    def country_dim(self) -> DataFrame:
        return staged(D.country_dimension(self.countries, self.inputs.country_regions), "country-dimension")

    @cached_property
    def resolved(self) -> DataFrame:
        return FT.resolve_sales(self.accepted, self.products, sent_if_few(self.customers), self.match_price)

    @cached_property
    def sales(self) -> DataFrame:
        return FT.sales_rows(self.resolved)

    @cached_property
    def plain_sales(self) -> DataFrame:
        return FT.plain_sales(self.accepted)

    @cached_property
    def product_totals(self) -> DataFrame:
        return FT.monthly_product_totals(self.plain_sales)

    @cached_property
    def product_facts(self) -> DataFrame:
        return FT.product_facts(self.resolved)

    @cached_property
    def named_facts(self) -> DataFrame:
        """Monthly product facts with country name and region instead of ids, staged once."""
        facts = R.facts_by_country_name(self.plain_sales, self.first_lines)
        return staged(facts.join(self.inputs.country_regions, "country_name", "left"), "named-facts")

    @cached_property
    def rep_facts(self) -> DataFrame:
        return FT.rep_facts(self.plain_sales, self.reps)

    @cached_property
    def unknown_reps(self) -> DataFrame:
        return Q.unknown_rep_sales(self.accepted, self.reps)
