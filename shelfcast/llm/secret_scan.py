"""Detection and masking of credentials in text, using only built-in Spark functions.

Fixed patterns match assignments, access keys and long hexadecimal strings. Keys in unknown formats
are detected by entropy: a window slides over each run of a character class within a candidate
string, and the run is flagged if any window's Shannon entropy reaches the class's threshold. An
allow list suppresses high-entropy false positives. It never suppresses a pattern match.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import between, bind, find_all, indices, prefix_scan


class Pattern(NamedTuple):
    """A regex whose full match is a secret if `group` captures at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    kind: str
    alphabet: str
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

WINDOW_SIZE = 20

# Each threshold is slightly below the typical entropy of a random window of its class.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass("entropy_mixed", string.ascii_letters + string.digits + "+/_-", 3.8),
)

# Candidates containing a match for any of these patterns skip the entropy check.
ALLOW_LIST = (
    # Words, identifiers, paths and numbers.
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]*+[/_+-][0-9]*+|[0-9]++$)++$",
    # Uppercase words and constants.
    r"^[A-Z/_-]++$",
    # UUIDs, integrity hashes, placeholders and sequential characters.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i:example|placeholder|xxxxxx|abcdefgh|01234567)",
)

_CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{WINDOW_SIZE},}}"

# Sums of n log n use fixed-point arithmetic to avoid accumulating floating-point error.
_FIXED_POINT_SCALE = 1 << 20


def peak_entropy(text: Column, alphabet: Column) -> Column:
    """Return the maximum entropy, in bits per character, of any window of `WINDOW_SIZE` characters.

    Each step adds one character to the counts and removes another, updating the sum of n log n
    for only those two. The entropy is `log2(WINDOW_SIZE) - sum / WINDOW_SIZE`.
    """
    nlogn = F.lit(
        [
            round(_FIXED_POINT_SCALE * n * math.log2(n or 1))
            for n in range(WINDOW_SIZE + 1)
        ]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("mass"), min_total.alias("lowest")
        )

    def min_window_sum(codes: Column) -> Column:
        def step(acc: Column, index: Column) -> Column:
            entering = codes[index]
            leaving = F.coalesce(F.get(codes, index - WINDOW_SIZE), F.lit(-1))
            n_leaving = F.get(acc["counts"], leaving)
            n_entering = acc["counts"][entering] - (entering == leaving).cast("int")
            removed = F.when(
                index >= WINDOW_SIZE, nlogn[n_leaving] - nlogn[n_leaving - 1]
            ).otherwise(0)
            total = acc["mass"] - removed + nlogn[n_entering + 1] - nlogn[n_entering]
            counts = F.transform(
                acc["counts"],
                lambda n, code: n
                + (code == entering).cast("int")
                - (code == leaving).cast("int"),
            )
            return make_state(
                counts,
                total,
                F.least(acc["lowest"], F.when(index >= WINDOW_SIZE - 1, total)),
            )

        initial = make_state(
            F.array_repeat(F.lit(0), F.length(alphabet)), F.lit(0), nlogn[WINDOW_SIZE]
        )
        return F.aggregate(indices(F.lit(0), F.size(codes)), initial, step)["lowest"]

    codes = F.transform(
        F.split(text, ""), lambda character: F.instr(alphabet, character) - 1
    )
    return math.log2(WINDOW_SIZE) - bind(codes, min_window_sum) / (
        _FIXED_POINT_SCALE * WINDOW_SIZE
    )


def _make_span(start: Column, rank: Column, end: Column, kind: Column) -> Column:
    return F.struct(
        start.alias("start"), rank.alias("rank"), end.alias("end"), kind.alias("kind")
    )


def _literal_struct_array(rows: Sequence[NamedTuple]) -> Column:
    """Convert `rows` to a literal array of structs, so one expression can process them all."""
    fields = (
        (F.lit(value).alias(name) for name, value in row._asdict().items())
        for row in rows
    )
    return F.array(*(F.struct(*values) for values in fields))


def _find_pattern_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        group = F.regexp_extract(match["value"], pattern.regex, pattern.group)
        return F.length(group) >= pattern.min_length

    return F.transform(
        F.filter(find_all(text, F.lit(pattern.regex)), is_long_enough),
        lambda match: _make_span(
            match["start"], F.lit(rank), match["end"], F.lit(pattern.kind)
        ),
    )


def _find_entropy_spans(text: Column, allow_list: Sequence[str]) -> Column:
    def scan_candidate(candidate: Column) -> Column:
        def scan_charset(charset: Column, index: Column) -> Column:
            regex = F.concat(
                F.lit(r"[\Q"), charset["alphabet"], F.lit(rf"\E]{{{WINDOW_SIZE},}}")
            )
            high_entropy_runs = F.filter(
                find_all(candidate["value"], regex),
                lambda run: peak_entropy(run["value"], charset["alphabet"])
                >= charset["min_bits"],
            )
            offset = candidate["start"]
            rank = len(PATTERNS) + index
            return F.transform(
                high_entropy_runs,
                lambda run: _make_span(
                    offset + run["start"], rank, offset + run["end"], charset["kind"]
                ),
            )

        return F.flatten(F.transform(_literal_struct_array(CLASSES), scan_charset))

    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"
    candidates = F.filter(
        find_all(text, F.lit(_CANDIDATE_PATTERN)),
        lambda match: ~match["value"].rlike(allow_regex),
    )
    return F.flatten(F.transform(candidates, scan_candidate))


def find_secret_spans(
    text: Column | str, allow_list: Sequence[str] = ALLOW_LIST
) -> Column:
    """Return all secret spans in `text` as `kind`, `start` and exclusive `end`, in code points.

    Spans are sorted by start, then by the order of their kind in `PATTERNS` and `CLASSES`. Spans of
    different kinds may overlap. Null or empty text produces an empty array.
    """

    def scan(full_text: Column) -> Column:
        spans = (
            _find_pattern_spans(full_text, pattern, rank)
            for rank, pattern in enumerate(PATTERNS)
        )
        return F.concat(*spans, _find_entropy_spans(full_text, allow_list))

    return F.transform(
        F.sort_array(bind(F.coalesce(text, F.lit("")), scan)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def mask_spans(text: Column | str, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping `spans` with one `mask`. Spans must be sorted by start."""

    def rewrite(context: Column) -> Column:
        characters = context["characters"]
        max_ends = context["covered"]

        def mask_span(span: Column, index: Column) -> Column:
            prefix = F.array_join(
                between(characters, max_ends[index], span["start"]), ""
            )
            return F.when(
                span["start"] >= max_ends[index], F.concat(prefix, F.lit(mask))
            )

        suffix = between(characters, F.element_at(max_ends, -1), F.size(characters))
        return F.array_join(
            F.concat(F.transform(context["spans"], mask_span), suffix), ""
        )

    def mask_all(sorted_spans: Column) -> Column:
        context = F.struct(
            sorted_spans.alias("spans"),
            F.split(text, "").alias("characters"),
            prefix_scan(sorted_spans["end"], F.greatest).alias("covered"),
        )
        return F.coalesce(
            F.when(F.size(sorted_spans) > 0, bind(context, rewrite)), text
        )

    return bind(spans, mask_all)


def redact_secrets(
    documents: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Mask the secrets in `text`, regardless of its length. Null and empty text are unchanged.

    No rows or columns are added or dropped, so duplicates are kept and empty input stays empty.
    """
    return documents.withColumn(
        "text", mask_spans("text", find_secret_spans("text", allow_list), mask)
    )
