import hashlib
import re
from collections import Counter
from tableguard.llm.credentials import find_secrets
from tests.llm.support import make_corpus_df
from tests.support.compare import to_multiset

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
PREFIXED_TOKEN = "ghp_" + "made_up_" * 3
OPAQUE_TOKEN = "MadeUp00" * 4

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def scan(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in HIGH_CONFIDENCE_PATTERNS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_example_verdict_requires_enough_repositories_and_owners(spark):
    owners_by_value = {
        "example": "aabc" + "-",
        "one_owner": "aaaaaaa",
        "few_repositories": "abcd",
    }
    rows = [
        (
            100 * value_index + n,
            f"password={value} password={value}",
            None,
            None if owner == "-" else owner,
        )
        for value_index, (value, owners) in enumerate(owners_by_value.items())
        for n, owner in enumerate(owners)
    ]
    secrets_df = find_secrets(
        make_corpus_df(spark, rows * 2), repository="doc_id", owner="source"
    )
    assert to_multiset(
        secrets_df, "doc_id div 100", "n_repositories", "n_owners", "verdict"
    ) == {
        (0, 5, 4, "example"): 10,
        (1, 7, 1, "live"): 14,
        (2, 4, 4, "live"): 8,
    }
