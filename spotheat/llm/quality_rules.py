"""Quality rules stored as bitmasks: scan the texts once, then filter, compare policies and run ablations on the result.

The *ledger* is a persisted table with each document's text metrics and a 64-bit mask, in which a bit is set
for every rule that the document fails. A *policy* is a versioned selection of hard and soft rules, so it
reduces to two masks. Corpus-wide reports aggregate over the few distinct masks and their counts.

Most thresholds follow the MassiveText filters (Rae et al., 2021), relaxed to support non-English text.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    getbit,
    lit,
    posexplode,
    shiftleft,
    struct,
    when,
)

from spotheat.llm import corpus
from spotheat.llm.text_measures import compute_text_metrics
from spotheat.session import new_scratch_path
from spotheat.sources.files import Folder

# Maps each rule name to its failure condition, a SQL predicate over ``text_measures.MEASURES``.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "garbled": "100 * n_garbled > word_chars",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}

_MASK_BITS = 64
_RULES_FILE = "_rules.json"


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``hard`` rules and at most ``tolerated`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0


BASE_POLICY = Policy(1, hard=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "repeated_lines",
        "one_word_dominates",
        "many_symbols",
        "few_letter_words",
        "mostly_capitals",
        "garbled",
    ),
    soft=(
        "short_words",
        "long_words",
        "many_digits",
        "bullet_list",
        "cut_off_lines",
        "too_many_words",
    ),
    tolerated=1,
)


class PolicyRegistry:
    """Stores policies in a shared folder. Versions are immutable, so ``policy_version`` identifies the exact policy."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def add(self, policy: Policy) -> None:
        """Register a policy idempotently. Raise ``ValueError`` if a different policy already has its version."""
        if policy.version not in self.versions():
            with suppress(FileExistsError):
                self._folder.create_text(
                    f"{policy.version}.json", json.dumps(asdict(policy))
                )
        if json.dumps(asdict(self.get(policy.version))) != json.dumps(asdict(policy)):
            raise ValueError(
                f"Version {policy.version} is another policy. A changed one needs a new version."
            )

    def versions(self) -> list[int]:
        files = self._folder.children("") if self._folder.exists("") else []
        return sorted(
            int(name.removesuffix(".json")) for name in files if name.endswith(".json")
        )

    def get(self, version: int | None = None) -> Policy:
        """Return the policy with the given version, or the latest by default."""
        versions = self.versions()
        version = max(versions, default=None) if version is None else version
        if version not in versions:
            raise LookupError(f"The book has the versions {versions}.")
        entry = json.loads(self._folder.read_text(f"{version}.json"))
        return Policy(
            version, tuple(entry["hard"]), tuple(entry["soft"]), entry["tolerated"]
        )


@dataclass(frozen=True)
class RuleLedger:
    """Persisted ``entries`` with ``doc_id``, the text metrics and the ``failed`` mask, where bit ``i`` is rule ``i``.

    The rules are stored with the entries, so a ledger stays valid when ``RULES`` changes.
    """

    entries: DataFrame
    rules: Mapping[str, str]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        rules: Mapping[str, str] = RULES,
        keep: Sequence[str] = (),
    ) -> RuleLedger:
        """Compute metrics on each full text, evaluate all rules and write the ledger.

        ``path`` must be a new folder and defaults to one in the shared scratch directory.

        Each row gets its own entry, even if its id is null or duplicated, so identical texts get identical
        verdicts. Null text is treated as empty, and by default fails only ``too_few_words``. A metric exactly
        at its threshold passes, as does a condition that evaluates to null. Columns in ``keep`` are also stored
        unless their names collide with ledger columns. Empty input produces an empty ledger.
        """
        return cls(
            compute_text_metrics(docs, keep).withColumn("failed", lit(0).cast("long")),
            {},
        ).with_rules(rules, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> RuleLedger:
        """Load an existing ledger. The rules file is written last, so a partially written ledger cannot be opened."""
        rules = json.loads(Folder(spark, path).read_text(_RULES_FILE))
        return cls(spark.read.parquet(path), rules)

    def with_rules(
        self, new_rules: Mapping[str, str], path: str | None = None
    ) -> RuleLedger:
        """Write a new ledger with ``new_rules`` in the next bits, without reading texts or re-evaluating old rules."""
        rules = _merge_rules(self.rules, new_rules)
        return _write_ledger(self._entries_under(rules), rules, path)

    def union(self, other: RuleLedger, path: str | None = None) -> RuleLedger:
        """Write a new ledger combining the entries and rules of both, e.g. from an older and a newer crawl.

        No text is read. Existing bits are remapped, and a rule missing from one side is evaluated on that side's
        metrics. Passthrough columns missing from one side are filled with nulls. Ids are not deduplicated.
        """
        rules = _merge_rules(self.rules, other.rules)
        entries = self._entries_under(rules).unionByName(
            other._entries_under(rules), allowMissingColumns=True
        )
        return _write_ledger(entries, rules, path)

    def keeps(self, policy: Policy, failed_mask: Column | None = None) -> Column:
        """Return a predicate for whether ``failed_mask`` (by default the ``failed`` column) passes ``policy``."""
        failed_mask = col("failed") if failed_mask is None else failed_mask
        hard, soft = (
            failed_mask.bitwiseAND(_rule_mask(self.rules, names))
            for names in (policy.hard, policy.soft)
        )
        return (hard == 0) & (bit_count(soft) <= policy.tolerated)

    def verdicts(self, policy: Policy = CURRENT_POLICY) -> DataFrame:
        """Return the entries with ``policy_version``, ``kept`` and ``reasons`` (the policy rules each one fails)."""
        failures = col("failed").bitwiseAND(
            _rule_mask(self.rules, {*policy.hard, *policy.soft})
        )
        return self.entries.withColumns(
            {
                "policy_version": lit(policy.version),
                "kept": self.keeps(policy),
                "reasons": self._names(failures),
            }
        )

    def ablation(
        self, policy: Policy = CURRENT_POLICY, by: Sequence[str] = ()
    ) -> DataFrame:
        """Report each rule's contribution to ``policy``. Returns one row per rule, or none for an empty ledger:

        ``rule``, ``bit``
        ``failing_docs``                     number of documents that fail the rule
        ``rescued_docs``, ``rescued_words``  additional documents and words kept if only this rule were dropped
        ``always_with``, ``ever_with``       other rules failed by all, and by any, of the failing documents

        Pass passthrough columns such as source or language in ``by`` to get these rows per group, which reveals
        rules that affect only one group. Nulls form their own group, and the columns above take precedence
        on a name collision.
        """
        rule_bit = expr("shiftleft(1L, bit)")
        fails_rule = col("failed").bitwiseAND(rule_bit) != 0
        other_failures = col("failed").bitwiseAND(bitwise_not(rule_bit))
        is_newly_kept = self.keeps(policy, other_failures) & ~self.keeps(policy)
        mask_counts, group_cols = self._patterns(by)
        by_rule = mask_counts.select(
            "*", posexplode(self._rule_names()).alias("bit", "rule")
        )
        report = by_rule.groupBy("rule", "bit", *group_cols).agg(
            _sum_where(fails_rule, "docs").alias("failing_docs"),
            _sum_where(is_newly_kept, "docs").alias("rescued_docs"),
            _sum_where(is_newly_kept, "words").alias("rescued_words"),
            self._names(bit_and(when(fails_rule, other_failures))).alias("always_with"),
            self._names(bit_or(when(fails_rule, other_failures))).alias("ever_with"),
        )
        return corpus.unpack_passthrough_columns(report)

    def policy_change(
        self, old: Policy, new: Policy, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compare two policies by totalling ``docs`` and ``words`` per ``kept_before`` and ``kept_after``.

        ``rules`` lists the rules failed by any document in the group. ``by`` adds grouping columns, as in ``ablation``.
        """
        mask_counts, group_cols = self._patterns(by)
        verdicts = self.keeps(old).alias("kept_before"), self.keeps(new).alias(
            "kept_after"
        )
        totals = (F.sum(name).alias(name) for name in ("docs", "words"))
        report = mask_counts.groupBy(*verdicts, *group_cols).agg(
            *totals, self._names(bit_or("failed")).alias("rules")
        )
        return corpus.unpack_passthrough_columns(report)

    def _patterns(self, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
        """Return document and word counts per group and mask, plus the name of the grouping column, if any.

        Map-side partial aggregation prevents a dominant mask or source from becoming a hot key.
        """
        group_cols = {corpus.PASSTHROUGH_COLUMN: struct(*by)} if by else {}
        grouped = self.entries.withColumns(group_cols).groupBy("failed", *group_cols)
        return grouped.agg(
            count("*").alias("docs"), F.sum("n_words").alias("words")
        ), list(group_cols)

    def _entries_under(self, rules: Mapping[str, str]) -> DataFrame:
        """Return the entries with the mask rebuilt for ``rules``, evaluating only rules missing from this ledger."""
        existing = {
            name: getbit("failed", lit(bit)) == 1 for bit, name in enumerate(self.rules)
        }
        failures = (
            existing[name] if name in existing else expr(condition)
            for name, condition in rules.items()
        )
        return self.entries.withColumn("failed", _to_bitmask(failures))

    def _rule_names(self) -> Column:
        return lit(list(self.rules)).cast("array<string>")

    def _names(self, mask: Column) -> Column:
        """Decode a mask into comma-separated rule names, in bit order."""
        return concat_ws(
            ",",
            *(
                when(getbit(mask, lit(bit)) == 1, name)
                for bit, name in enumerate(self.rules)
            ),
        )


def _merge_rules(first: Mapping[str, str], second: Mapping[str, str]) -> dict[str, str]:
    rules = {**first, **second}
    if len(rules) > _MASK_BITS or not first.items() <= rules.items():
        raise ValueError(
            f"A ledger holds up to {_MASK_BITS} rules, and a changed rule needs a new name."
        )
    return rules


def _write_ledger(
    entries: DataFrame, rules: Mapping[str, str], path: str | None
) -> RuleLedger:
    path = path or new_scratch_path(entries.sparkSession, "rule-ledger")
    stored_entries = corpus.stored(entries, path)
    Folder(entries.sparkSession, path).create_text(_RULES_FILE, json.dumps(rules))
    return RuleLedger(stored_entries, rules)


def _to_bitmask(conditions: Iterable[Column]) -> Column:
    bits = (
        shiftleft(condition.eqNullSafe(True).cast("long"), bit)
        for bit, condition in enumerate(conditions)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long"))


def _rule_mask(rules: Mapping[str, str], names: Collection[str]) -> Column:
    if unknown := sorted(set(names) - set(rules)):
        raise ValueError(f"The ledger has no rule called {', '.join(unknown)}.")
    bits = sum(1 << bit for bit, name in enumerate(rules) if name in names)
    return lit(int.from_bytes(bits.to_bytes(_MASK_BITS // 8), signed=True)).cast("long")


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))
