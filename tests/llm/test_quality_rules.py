"""Tests for text metrics, rule failure bitmasks, policies and ablations against a pure-Python reference."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col, lit, when

from spotheat.llm import queries
from spotheat.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    PolicyRegistry,
    RuleLedger,
)
from spotheat.llm.text_measures import MEASURES, compute_text_metrics
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    collect_row_counts,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.physical import get_physical_plan

WHITESPACE = " \t\n\x0b\x0c\r"


def clean(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).translate(
        str.maketrans("0123456789", "aeioulmnst")
    )


# Synthetic texts, each built to fail the rule named by its key.
FAILING_TEXT_BY_RULE = {
    "too_few_words": clean(1, 19),
    "repeated_passages": f"{clean(2, 16)} {clean(3, 68)} {clean(2, 16)}",
    "repeated_lines": f"{clean(4, 60)}\nread on\nread on\nread on",
    "one_word_dominates": " spam ".join(clean(5, 40).split()),
    "many_symbols": f"{clean(6, 40)} a#b*c$d%e&",
    "few_letter_words": f"{clean(7, 20)} ! ? . , ; :",
    "mostly_capitals": clean(8, 40).upper(),
    "garbled": f"{clean(9, 30)} a�\x01\x85",
    "short_words": " ".join(word[-2:] for word in clean(10, 40).split()),
    "long_words": " ".join(word * 4 for word in clean(11, 40).split()),
    "many_digits": generate_text(12, 40),
    "bullet_list": "\n".join(f" • {clean(n, 10)}" for n in range(13, 17)),
    "cut_off_lines": f"{clean(17, 20)}… \r\n{clean(18, 20)}...",
    "too_many_words": clean(19, 200_000),
}
BOUNDARY_TEXTS = [
    clean(20, 20),
    f"{clean(2, 15)} {clean(3, 70)} {clean(2, 15)}",
    f"{clean(6, 39)} a#b*c$d%",
]
EDGE_CASE_TEXTS = [
    "a\n a\na \na\r\na\n \n \n\n",
    "a\xa0b c\x1cd",
    "x " * 8,
    "x " * 9,
    *["1 2 3 4", "5 6 7 8"] * 2,
]
DOCS = [
    *enumerate(
        [
            *FAILING_TEXT_BY_RULE.values(),
            *BOUNDARY_TEXTS,
            f"- {generate_text(21, 40)}",
            *EDGE_CASE_TEXTS,
        ],
        100,
    ),
    *make_edge_case_docs(),
]


def compute_reference_metrics(text: str | None) -> dict[str, int]:
    words = re.findall(f"[^{WHITESPACE}]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(WHITESPACE)]
    characters = "".join(words)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": len(characters),
        "n_symbols": sum(char in "#*$%&|<>" for char in characters),
        "n_letters": sum(map(str.isalpha, characters)),
        "n_capitals": sum(char.isalpha() and char.isupper() for char in characters),
        "n_digits": sum(map(str.isdigit, characters)),
        "n_garbled": sum(
            char == "�" or unicodedata.category(char) == "Cc" for char in characters
        ),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_bullet_lines": sum(
            bool(re.match(f"[{WHITESPACE}]*([-*] |[•‣◦▪])", line)) for line in lines
        ),
        "n_ellipsis_lines": sum(
            line.rstrip(WHITESPACE).endswith(("...", "…")) for line in lines
        ),
    }


def decode_rule_mask(mask: int) -> list[str]:
    return [name for bit, name in enumerate(RULES) if mask >> bit & 1]


def passes_policy(policy: Policy, failed_rules: set[str]) -> bool:
    return (
        not failed_rules & {*policy.hard}
        and len(failed_rules & {*policy.soft}) <= policy.tolerated
    )


@pytest.fixture(scope="module")
def ledger(spark) -> RuleLedger:
    return RuleLedger.build(create_docs_df(spark, DOCS).coalesce(2))


def test_metrics_match_python_reference(ledger):
    expected = Counter(
        (doc_id, *map(compute_reference_metrics(text).get, MEASURES))
        for doc_id, text in DOCS
    )
    assert collect_row_counts(ledger.entries, "doc_id", *MEASURES) == expected


def test_invalid_utf8_bytes_count_as_garbled(spark):
    # The text is deliberately corrupted.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"ab \xff c\xc3").cast("string").alias("text")
    )
    assert collect_row_counts(
        compute_text_metrics(docs_df),
        "n_words",
        "word_chars",
        "n_garbled",
        "n_letter_words",
    ) == {(3, 5, 2, 2): 1}


def test_each_rule_sets_its_own_bit_and_boundary_values_pass(ledger):
    mask_by_doc_id = dict(ledger.entries.select("doc_id", "failed").collect())
    actual = [
        decode_rule_mask(mask_by_doc_id[doc_id])
        for doc_id, _ in DOCS[: len(FAILING_TEXT_BY_RULE) + len(BOUNDARY_TEXTS)]
    ]
    assert actual == [*([name] for name in RULES), *[[]] * len(BOUNDARY_TEXTS)]
    assert [decode_rule_mask(mask_by_doc_id[doc_id]) for doc_id in (5, 6, 7)] == [
        ["too_few_words"]
    ] * 3


@pytest.mark.parametrize(
    "policy", [BASE_POLICY, CURRENT_POLICY, Policy(3, (), tuple(RULES), tolerated=2)]
)
def test_policy_evaluation_uses_only_stored_bitmasks(ledger, policy):
    verdicts_df = ledger.verdicts(policy)
    assert not re.search("InArrow|Exchange", get_physical_plan(verdicts_df))
    rows = verdicts_df.collect()
    assert len(rows) == len(DOCS) and {row.kept for row in rows} == {True, False}
    for row in rows:
        reasons = [
            name
            for name in decode_rule_mask(row.failed)
            if name in (*policy.hard, *policy.soft)
        ]
        assert (row.kept, row.reasons) == (
            passes_policy(policy, {*reasons}),
            ",".join(reasons),
        )
        assert row.policy_version == policy.version


def test_ablation_matches_reevaluating_policy_without_each_rule(ledger):
    entries = [
        ({*decode_rule_mask(row.failed)}, row.n_words)
        for row in ledger.entries.collect()
    ]
    expected = []
    for bit, rule in enumerate(RULES):
        hard, soft = (
            tuple({*names} - {rule})
            for names in (CURRENT_POLICY.hard, CURRENT_POLICY.soft)
        )
        ablated_policy = replace(CURRENT_POLICY, hard=hard, soft=soft)
        recovered_word_counts = [
            num_words
            for failures, num_words in entries
            if passes_policy(ablated_policy, failures)
            and not passes_policy(CURRENT_POLICY, failures)
        ]
        other_failures = [
            failures - {rule} for failures, _ in entries if rule in failures
        ]
        cooccurring_rules = (
            ",".join(
                name
                for name in RULES
                if quantifier(name in failures for failures in other_failures)
            )
            for quantifier in (all, any)
        )
        expected.append(
            (
                rule,
                bit,
                len(other_failures),
                len(recovered_word_counts),
                sum(recovered_word_counts),
                *cooccurring_rules,
            )
        )
    assert ledger.ablation().orderBy("bit").collect() == expected


def test_policy_change_accounts_for_every_document(ledger):
    failures_per_doc = [
        {*decode_rule_mask(row.failed)} for row in ledger.entries.collect()
    ]
    expected = Counter(
        (passes_policy(BASE_POLICY, failures), passes_policy(CURRENT_POLICY, failures))
        for failures in failures_per_doc
    )
    transitions = {
        row[:2]: row
        for row in ledger.policy_change(BASE_POLICY, CURRENT_POLICY).collect()
    }
    assert {verdicts: row.docs for verdicts, row in transitions.items()} == expected
    assert (
        "many_symbols" in transitions[True, False].rules
        and "too_few_words" not in transitions[True, False].rules
    )


def test_stored_ledger_accepts_up_to_64_rules(spark, tmp_path):
    RuleLedger.build(
        create_docs_df(spark, [(1, "a"), (2, "a b c")]),
        f"{tmp_path}/first",
        {"undecided": "NULL > n_words"},
    )
    new_rules = {f"over_{n}": f"n_words > {n % 3}" for n in range(63)}
    RuleLedger.open(spark, f"{tmp_path}/first").with_rules(
        new_rules, f"{tmp_path}/second"
    )
    ledger = RuleLedger.open(spark, f"{tmp_path}/second")
    policy = Policy(1, ("undecided", "over_62"))
    assert sorted(
        collect_row_counts(ledger.verdicts(policy), "doc_id", "kept", "reasons")
    ) == [(1, True, ""), (2, False, "over_62")]
    assert collect_row_counts(
        ledger.ablation(policy).filter("rescued_docs > 0"), "bit", "rescued_words"
    ) == {(63, 3): 1}
    for invalid_rules in ({"one_more": "true"}, {"over_0": "true"}):
        with pytest.raises(ValueError, match="up to 64 rules"):
            ledger.with_rules(invalid_rules)
    with pytest.raises(ValueError, match="no rule called repeated_passages"):
        ledger.verdicts(BASE_POLICY)


def test_grouped_ablation_and_policy_change_match_per_source_results(ledger):
    source_col = when(col("doc_id") % 3 == 0, "hot").when(
        col("doc_id") % 3 == 1, "other"
    )
    full_ledger = replace(
        ledger,
        entries=ledger.entries.withColumns(
            {"source": source_col, "rule": lit("extra")}
        ),
    )
    expected_ablation = Counter()
    expected_change = Counter()
    for source in ("hot", "other", None):
        source_ledger = replace(
            full_ledger,
            entries=full_ledger.entries.filter(col("source").eqNullSafe(source)),
        )
        expected_ablation.update(
            (*row, source) for row in source_ledger.ablation().collect()
        )
        expected_change.update(
            (*row, source)
            for row in source_ledger.policy_change(
                BASE_POLICY, CURRENT_POLICY
            ).collect()
        )
    assert collect_row_counts(
        full_ledger.ablation(by=["source", "rule"]), "*"
    ) == expected_ablation and len(expected_ablation) == 3 * len(RULES)
    assert (
        collect_row_counts(
            full_ledger.policy_change(BASE_POLICY, CURRENT_POLICY, by=["source"]), "*"
        )
        == expected_change
    )


def test_union_merges_ledgers_with_different_rules(spark):
    docs, rules = DOCS[:13], list(RULES.items())
    old_ledger = RuleLedger.build(
        create_docs_df(spark, docs[:7]), rules=dict(rules[:9])
    )
    new_ledger = RuleLedger.build(
        create_docs_df(spark, docs[6:]), rules=dict(rules[:4:-1]), keep=["block"]
    )
    merged_ledger = old_ledger.union(new_ledger)
    actual = collect_row_counts(
        merged_ledger.verdicts(Policy(3, tuple(RULES))), "doc_id", "reasons", "block"
    )
    expected = [(doc_id, name) for (doc_id, _), name in zip(docs, RULES)]
    assert actual == Counter(
        [
            *((*row, None) for row in expected[:7]),
            *((*row, "extra") for row in expected[6:]),
        ]
    )
    with pytest.raises(ValueError, match="a changed rule needs a new name"):
        merged_ledger.union(
            replace(old_ledger, rules={"too_few_words": "n_words < 50"})
        )


def test_registered_policy_versions_are_immutable(spark, tmp_path):
    registry = PolicyRegistry(spark, f"{tmp_path}/policies")
    with pytest.raises(LookupError):
        registry.get()
    for policy in (replace(BASE_POLICY, version=10), CURRENT_POLICY, CURRENT_POLICY):
        registry.add(policy)
    with pytest.raises(ValueError, match="needs a new version"):
        registry.add(replace(CURRENT_POLICY, tolerated=0))
    assert (registry.versions(), registry.get(2), registry.get().version) == (
        [2, 10],
        CURRENT_POLICY,
        10,
    )


def test_handles_passthrough_column_collisions_and_empty_input(spark):
    docs_df = create_docs_df(spark, [(1, "two words")]).withColumn(
        "failed", lit("extra")
    )
    verdicts_df = RuleLedger.build(
        docs_df, keep=["block", "n_words", "failed", "kept"]
    ).verdicts(BASE_POLICY)
    assert collect_row_counts(verdicts_df, "block", "n_words", "reasons", "kept") == {
        ("extra", 2, "too_few_words", False): 1
    }
    empty_ledger = RuleLedger.build(create_docs_df(spark, []))
    assert empty_ledger.verdicts().collect() == empty_ledger.ablation().collect() == []


def test_quality_queries_match_reference_sql_and_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts_df = queries.quality_verdicts(spark, str(data_dir))
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]),
        queries.load_query_sql("base_quality_measures"),
        data_dir,
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()

    labeled_df = verdicts_df.filter("n_words >= 20").join(
        queries.read_table(spark, str(data_dir), "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.2

    failure_counts = dict(
        queries.quality_rule_ablation(spark, str(data_dir))
        .select("rule", "failing_docs")
        .collect()
    )
    assert Counter(failure_counts) == Counter(
        name
        for row in verdicts_df.collect()
        for name in decode_rule_mask(row.rule_bits)
    )
