"""String expressions for comparison, sorting and tokenization."""

from collections.abc import Iterable


def normalize_text(text: str) -> str:
    """Lowercase a string and trim trailing spaces for comparison."""
    return f"rtrim(lower({text}))"


def swedish_sort_key(text: str) -> str:
    """Build a case-insensitive key that sorts z, å, ä, ö; code point order would put ä before å."""
    return f"translate(lower({text}), 'åä', 'äå')"


def concat_parts(parts: Iterable[str]) -> str:
    """Concatenate the parts with slashes, as in ``K/7``. Return null if any part is null."""
    return "(" + " || '/' || ".join(parts) + ")"


def split_words(text: str) -> str:
    """Tokenize a string into an array of lowercase alphanumeric words."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
