"""Text standardisation, tokenisation and n-grams as Column expressions.

Two dialects are supported and stored with every vocabulary built from them:

* ``unicode`` - full Unicode lower-casing (final sigma, dotted capital I), tokens
  split on Unicode white space and the separators U+001C..U+001F.
* ``ascii`` - only A-Z are lower-cased, tokens split on ASCII white space, so a
  no-break space stays inside a token.

Both delete the 32 ASCII punctuation characters, so ``don't`` becomes ``dont``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The 32 ASCII punctuation characters that standardisation deletes.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# The same set as a regular-expression class: the ranges 0x21-0x2F, 0x3A-0x40,
# 0x5B-0x60 and 0x7B-0x7E.
PUNCTUATION_CLASS = r"[!-/:-@\[-`{-~]"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# Token patterns: maximal runs of non-separator characters.
TOKEN_PATTERNS = {
    "unicode": r"(?U)[^\s\x{1c}-\x{1f}]+",
    "ascii": r"[^ \t\n\x{0b}\f\r]+",
}

DIALECTS = tuple(TOKEN_PATTERNS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check(dialect: str) -> None:
    if dialect not in TOKEN_PATTERNS:
        raise ValueError(f"unknown dialect {dialect!r}; use one of {DIALECTS}")


def lower_case(c: Column | str, dialect: str = "unicode") -> Column:
    """Lower-case by the dialect's rule."""
    _check(dialect)
    c = _col(c)
    return F.lower(c) if dialect == "unicode" else F.translate(c, UPPER_ASCII, LOWER_ASCII)


def standardize(c: Column | str, dialect: str = "unicode") -> Column:
    """Lower-case, then delete ASCII punctuation. White space and accents stay."""
    return F.regexp_replace(lower_case(c, dialect), PUNCTUATION_CLASS, "")


def tokenize(c: Column | str, dialect: str = "unicode") -> Column:
    """Standardise and split into the ordered array of non-empty tokens."""
    return split_tokens(standardize(c, dialect), dialect)


def split_tokens(standardized: Column | str, dialect: str = "unicode") -> Column:
    """Split already standardised text into tokens."""
    _check(dialect)
    return F.regexp_extract_all(_col(standardized), F.lit(TOKEN_PATTERNS[dialect]), 0)


def _joiner(k: int):
    def join(s: Column) -> Column:
        return F.concat_ws(" ", *[s[str(j)] for j in range(k)])

    return join


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """All grams of length 1..n, space-joined: unigrams first, then bigrams, and so on.

    ``[a, b, c]`` with ``n=2`` gives ``[a, b, c, 'a b', 'b c']``. Pass a column
    reference (not a tokenising expression) so the tokens are computed once.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    toks = _col(tokens)
    parts = [toks]
    for k in range(2, n + 1):
        m = F.size(toks) - (k - 1)
        shifted = [F.slice(toks, j + 1, F.greatest(m, F.lit(1))) for j in range(k)]
        grams = F.transform(F.arrays_zip(*shifted), _joiner(k))
        # Texts shorter than k tokens have no k-grams.
        parts.append(F.when(m >= 1, grams).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts) if len(parts) > 1 else toks
