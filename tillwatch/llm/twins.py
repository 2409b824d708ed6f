"""Equivalence classes of bucket members, such as pages generated from the same template.

A token unique to one member never appears in an intersection. Members that differ only by the same
number of such tokens are equivalent (*twins*): they have the same similarity to any other member.
Only the first member of each class is compared, and the other members' results are derived from it.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from tillwatch.functions.sql import to_column_map, to_aliased_columns
from tillwatch.llm.frames import salted_join, materialize

_MEMBER_KEYS = ["bucket", "key"]

# A pair is counted in its clique or first common bucket, so equivalent members must share those.
_EQUIVALENCE_KEY = "unhex(sha1(to_json(struct(bucket, shared, n_shingles, n_own, clique, earlier_buckets))))"
_PRECEDING_BUCKETS_WINDOW = (
    "PARTITION BY key ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


@dataclass(frozen=True)
class Twins:
    """Materialized equivalence classes.

    ``members`` maps each member to its class (``kind``). ``kinds`` holds each class's
    representative key (``first``) and document count (``total``).
    """

    members: DataFrame
    kinds: DataFrame

    @classmethod
    def of(
        cls, digests_df: DataFrame, entries_df: DataFrame, threshold: Fraction
    ) -> "Twins":
        """Group bucket members into equivalence classes.

        ``digests_df`` is the materialized ``TileProcessor.marks`` output for the selected buckets'
        chunks. ``entries_df`` holds the entries of all buckets.
        """
        by_token = digests_df.selectExpr(
            *_MEMBER_KEYS, "explode(tokens) AS token"
        ).groupBy("bucket", "token")
        unique_tokens_df = by_token.agg(
            *to_aliased_columns(key="IF(count(*) = 1, min(key), NULL)")
        ).dropna(subset="key")
        unique_stats_df = unique_tokens_df.groupBy(*_MEMBER_KEYS).agg(
            *to_aliased_columns(own="bit_xor(token)", n_own="count(*)")
        )
        memberships_df = entries_df.withColumns(
            to_column_map(
                earlier_buckets=f"collect_list(bucket) OVER ({_PRECEDING_BUCKETS_WINDOW})"
            )
        )
        token_cols = to_column_map(
            shared="digest ^ zeroifnull(own)", n_own="zeroifnull(n_own)"
        )
        are_similar = f"""(n_shingles - n_own) * {threshold.denominator}
            >= (n_shingles + n_own) * {threshold.numerator}"""
        link_condition = (
            f"{are_similar} AND clique IS NULL AND size(earlier_buckets) = 0"
        )
        members_df = (
            digests_df.join(memberships_df, _MEMBER_KEYS)
            .join(unique_stats_df, _MEMBER_KEYS, "left")
            .withColumns(token_cols)
            .select(
                *_MEMBER_KEYS,
                "copies",
                *to_aliased_columns(kind=_EQUIVALENCE_KEY, link_here=link_condition),
            )
        )
        members_df = materialize(members_df, "twins")
        aggregates = to_aliased_columns(
            first="min(key)", total="sum(copies)", count="count(*)"
        )
        classes_df = (
            members_df.groupBy("bucket", "kind").agg(*aggregates).filter("count > 1")
        )
        return cls(members_df, materialize(classes_df, "kinds"))

    def stand_ins(self) -> DataFrame:
        """Return ``stands_for`` per member: the class's document count if representative, else 0."""
        weight_cols = to_aliased_columns(stands_for="IF(key = first, total, 0)")
        return self._members_of(self.kinds).select(*_MEMBER_KEYS, *weight_cols)

    def forest(self, tile_forest_df: DataFrame) -> DataFrame:
        """Derive the rows missing from the materialized tile forest.

        These cover the non-representative members and the links within each class.
        """
        link_counts_df = tile_forest_df.groupBy(
            "bucket", *to_aliased_columns(first="node")
        ).agg(*to_aliased_columns(found="sum(links)"))
        classes_df = materialize(
            self.kinds.join(link_counts_df, ["bucket", "first"], "left"), "kinds"
        )
        links_expr = (
            "IF(key = first, 0, zeroifnull(found)) + IF(link_here, total - copies, 0)"
        )
        derived_df = self._members_of(classes_df).select(
            *to_aliased_columns(node="key", parent="first", links=links_expr)
        )
        return derived_df.filter("links > 0")

    def _members_of(self, classes_df: DataFrame) -> DataFrame:
        return salted_join(self.members, classes_df.drop("bucket"), "kind", "key")
