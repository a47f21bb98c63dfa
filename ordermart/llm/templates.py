"""Convert texts to token templates with typed placeholders for numbers, units and names."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.blocks import hash_strings, split_words, text_bytes, window_hashes

LITERAL, NUMBER, UNIT, NAME, OPERATOR = range(5)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion; each may take a plural s.
UNITS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mg kg gram kilogram ton tonne ounce oz pound lb
    ml liter litre gallon pint cup second minute hour day week month year mph kph
    $ € £ ¥ dollar cent euro yen % percent degree
""".split()

# Common first words of sentences and questions, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a after all an and are as at because before but by calculate can compute did do does each every
    find for from given he her his how i if in is it its let of on she so solve some suppose that
    the their then there these they this to was we what when where which while who why with you
""".split()

NUMERAL = r"^\p{N}+(?:[.,:/]\p{N}+)*(?:st|nd|rd|th)?$"
OPERATORS = "-+*÷=^<>"
OPERAND = r"^(?:\p{N}.*|[b-hj-z%$€£¥])$"
UNICODE_PUNCTUATION = r"[\x{a0}¡«»¿\x{2000}-\x{206f}\x{3000}-\x{3002}]"


class Tokens(NamedTuple):
    """The row index, kind and lowercase hash of each token in a block, in text order."""

    rows: np.ndarray
    kinds: np.ndarray
    values: np.ndarray


class Windows(NamedTuple):
    """Sliding windows over `tokens`, with the start offset and template hash of each."""

    tokens: Tokens
    starts: np.ndarray
    keys: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts, dropping punctuation but keeping operators between numerals or variables.

    Capitalised words are classified as names unless they are in `SENTENCE_STARTERS`.
    """
    words = split_words(_pretokenize(texts))
    lowercased = pc.utf8_lower(words.distinct)

    def is_in(vocabulary: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(vocabulary, lowercased.type))

    kinds = np.full(len(lowercased), LITERAL, np.int8)
    for kind, mask in (
        (NAME, pc.and_not(pc.utf8_is_title(words.distinct), is_in(SENTENCE_STARTERS))),
        (UNIT, is_in(UNITS + [f"{unit}s" for unit in UNITS])),
        (
            NUMBER,
            pc.or_(is_in(NUMBER_WORDS), pc.match_substring_regex(lowercased, NUMERAL)),
        ),
        (OPERATOR, is_in(list(OPERATORS))),
    ):
        kinds[mask.to_numpy(zero_copy_only=False)] = kind
    hashes = hash_strings(pc.replace_substring(lowercased, "ß", "ss"))
    tokens = Tokens(words.rows, kinds[words.codes], hashes[words.codes])
    is_operand = pc.match_substring_regex(lowercased, OPERAND).to_numpy(
        zero_copy_only=False
    )
    return _drop_non_arithmetic_operators(tokens, is_operand[words.codes])


def as_template(
    tokens: Tokens, slot_kinds: Collection[int], keep_operators: bool
) -> Tokens:
    """Build a template, treating kinds not in `slot_kinds` as literals.

    Operators are dropped unless `keep_operators` is set. Adjacent slots of the same kind are
    merged, as in "Mary Ann" or "two hundred".
    """
    rows, kinds, hashes = (
        tokens if keep_operators else _select_tokens(tokens, tokens.kinds != OPERATOR)
    )
    kinds = np.int8([k if k in slot_kinds else LITERAL for k in range(OPERATOR + 1)])[
        kinds
    ]
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (
        (kinds[1:] != kinds[:-1]) | (kinds[1:] == LITERAL) | (rows[1:] != rows[:-1])
    )
    return _select_tokens(Tokens(rows, kinds, hashes), is_start)


def template_windows(template: Tokens, width: int, min_literals: float) -> Windows:
    """Return sliding windows that lie within one text and have at least `min_literals` literals."""
    rows, kinds, hashes = template
    is_literal = kinds == LITERAL
    placeholders = hash_strings(pa.array(["", "<number>", "<unit>", "<name>"]))
    keys = window_hashes(np.where(is_literal, hashes, placeholders[kinds]), width)
    n_literals = sum(
        is_literal.view(np.int8)[offset : offset + len(keys)] for offset in range(width)
    )
    same_text = rows[: len(keys)] == rows[width - 1 :]
    starts = np.flatnonzero(same_text & (n_literals >= min_literals))
    return Windows(template, starts, keys[starts])


def _select_tokens(tokens: Tokens, mask: np.ndarray) -> Tokens:
    return Tokens(*(column[mask] for column in tokens))


def _drop_non_arithmetic_operators(tokens: Tokens, is_operand: np.ndarray) -> Tokens:
    """Drop operator tokens that are not between two operands, such as hyphens and bullets."""
    keep_mask = tokens.kinds != OPERATOR
    operator_indices = np.flatnonzero(~keep_mask)
    word_indices = np.flatnonzero(keep_mask)
    next_word = np.searchsorted(word_indices, operator_indices)
    is_interior = (next_word > 0) & (next_word < len(word_indices))
    left = word_indices[next_word[is_interior] - 1]
    right = word_indices[next_word[is_interior]]
    same_text = tokens.rows[left] == tokens.rows[right]
    keep_mask[operator_indices[is_interior]] = (
        is_operand[left] & is_operand[right] & same_text
    )
    return _select_tokens(tokens, keep_mask)


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Replace punctuation outside numerals with spaces, and split off operators and units."""
    for pattern, replacement in (("[−–]", "-"), ("×", "*"), (r"[\s)]/|/[\s(]", "÷")):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    texts = pc.replace_substring_regex(texts, f"[{OPERATORS}]", r" \0 ")
    texts = pc.replace_substring_regex(texts, UNICODE_PUNCTUATION, " ")
    texts = pc.replace_substring_regex(texts, r"([$€£¥])(\d)", r" \1 \2")
    unit_pattern = "|".join(rf"{unit}s?\b" for unit in UNITS if unit.isalpha())
    texts = pc.replace_substring_regex(
        texts, rf"(?i)(\d)([%$€£¥]|{unit_pattern})", r"\1 \2 "
    )
    data, bounds = text_bytes(texts)
    translation_table = [
        b if b > 127 or chr(b).isalnum() or chr(b) in OPERATORS else 32
        for b in range(256)
    ]
    cleaned = np.frombuffer(
        bytearray(data).translate(bytes(translation_table)), np.uint8
    )
    digit_indices = np.flatnonzero(data - np.uint8(ord("0")) < 10)
    row = np.searchsorted(bounds, digit_indices, "right")

    def matches_at(offset: int, chars: bytes) -> np.ndarray:
        in_bounds = (digit_indices + offset >= bounds[row - 1]) & (
            digit_indices + offset < bounds[row]
        )
        return in_bounds & np.isin(
            data.take(digit_indices + offset, mode="clip"), list(chars)
        )

    for offset, keep_mask in (
        (1, matches_at(1, b".,:/") & matches_at(2, b"0123456789")),
        (2, matches_at(1, b" ") & matches_at(2, b"%$")),
        (-2, matches_at(-1, b" ") & matches_at(-2, b"$")),
    ):
        cleaned[digit_indices[keep_mask] + offset] = data[
            digit_indices[keep_mask] + offset
        ]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds), pa.py_buffer(cleaned)
    )
