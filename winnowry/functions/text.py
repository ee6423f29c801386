"""String expressions for whitespace handling, sentence splitting, tokenization and term weights."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters (Russian and ASCII letters), as the body of a regex character class.
LETTERS = "а-яА-ЯёЁa-zA-Z"

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

SENTENCE_MARK = "[.?!]"

# Russian abbreviations whose trailing period does not end a sentence.
ABBREVIATIONS = ("г", "гг", "кн", "ул", "см", "стр", "т", "е")

# Java's lookbehind treats surrogate pairs as single characters only if one appears later in the regex.
_ASTRAL_CAPITAL = "\N{DESERET CAPITAL LETTER LONG I}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def normalize_answer(answer: Column) -> Column:
    """Lowercase and strip an answer so comparisons ignore case and surrounding whitespace."""
    return strip(F.lower(answer))


def has_digit(text: Column) -> Column:
    """Return whether the text contains any Unicode decimal digit."""
    return text.rlike(r"\p{Nd}")


def sentence_end_pattern(abbreviations: Collection[str] = ABBREVIATIONS) -> str:
    """Build a regex that matches sentence-ending punctuation.

    It matches a terminator plus any closing quotes or brackets, followed by whitespace and an
    uppercase letter or opening punctuation. Periods after initials and abbreviations are excluded.
    """
    abbrev_patterns = [
        "".join(f"[{c.lower()}{c.upper()}]" for c in word) for word in abbreviations
    ]
    initial_or_abbrev = "|".join([r"\p{Lu}", *abbrev_patterns])
    return (
        r'[.?!…][»")]*+'
        rf"(?<!(?<!\p{{L}})(?:{initial_or_abbrev})\.)"
        rf'(?=\p{{IsWhite_Space}}++[\p{{Lu}}{_ASTRAL_CAPITAL}«"(—])'
    )


def split_after(text: Column, boundary: str, min_chars: int = 0) -> Column:
    """Split text after matches of ``boundary`` into segments that concatenate to the original.

    Boundaries within the first ``min_chars`` characters of a segment are ignored.
    """
    pattern = rf"(?s)(?!\z).{{0,{min_chars}}}+.*?(?:{boundary}|\z)"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def strip_and_drop_empty(segments: Column) -> Column:
    """Strip each string in an array and drop the empty results."""
    return F.array_remove(F.transform(segments, strip), "")


def tokenize(text: Column, letters: str = LETTERS) -> Column:
    """Split text into lowercase runs of ``letters``. Any other character is a delimiter."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"[{letters}]+"), 0), F.lower)


def candidate_term_pattern(terms: Collection[str], letters: str = LETTERS) -> str:
    """Build a prefilter regex for words that may match one of ``terms`` after tokenization."""

    def escape(characters: str) -> str:
        return "".join(f"\\x{{{ord(character):x}}}" for character in characters)

    # The dotted capital I is the only letter that lowercases to two characters.
    variants = sorted(
        {s for term in terms for s in (term, term.replace("İ".lower(), "İ")) if s}
    )
    if not variants:
        return "(?!)"
    # A plain leading character class lets the regex engine skip most positions quickly.
    first_chars = escape("".join(variant[0] for variant in variants))
    suffixes = "|".join(escape(variant[1:]) for variant in variants)
    return f"(?iu:[{first_chars}])(?<![{letters}].)(?iu:{suffixes})(?![{letters}])"


def remove_stopwords(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates among the remaining tokens."""
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))


def join_tokens(tokens: Column) -> Column:
    """Join tokens into a space-separated string."""
    return F.array_join(tokens, " ")


def matching_searches(
    tokens: Column, searches: Mapping[str, Collection[str]]
) -> Column:
    """Return the names of searches with all their terms in ``tokens``, skipping empty searches."""
    matches = [
        F.when(
            reduce(and_, (F.array_contains(tokens, term) for term in terms)),
            F.lit(name),
        )
        for name, terms in searches.items()
        if terms
    ]
    return F.array_compact(F.array(*matches).cast("array<string>"))


def idf(n_documents: Column | int, doc_freq: Column, smooth: bool = True) -> Column:
    """Compute inverse document frequency: ``ln(N / (1 + df))`` if ``smooth``, else ``ln(N / df)``.

    The smoothed value is zero for a term in all but one document, and negative for a term in all.
    """
    return F.log(F.lit(n_documents) / (doc_freq + 1 if smooth else doc_freq))
