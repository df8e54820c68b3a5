"""Normalize text into a template of lowercase words, with typed placeholders for its parameters.

    Anna walks 3.5 km in two hours.   ->   <name> walks <number> <unit> in <number> <unit>

Punctuation and whitespace are ignored. Any capitalised word that is not a common sentence opener is
treated as a name; false positives only make the template more general.

A number maps to one placeholder in any format, such as "245", "3/4" or "two hundred forty-five".
Each word of a name gets its own placeholder, because "Mary Jane" is indistinguishable from
"Yesterday Jane".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_SCALES = "dozen hundred thousand million billion".split()
_NUMBER_WORDS = ["zero", *_ONES, *_TEENS, *_TENS, *_SCALES]

# Units of length, mass, volume, time, speed, temperature, percentage and currency.
_UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes hr hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit % percent
    $ € £ ¥ cent cents dollar dollars euro euros yen
""".split()

# English words that are commonly capitalised only because they start a sentence.
_SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given he her his how if in is it its let many of on she so solve some suppose that the
    their then there these they this to we what when where which while who why with you
""".split()


def with_template(df: DataFrame, text: Column) -> DataFrame:
    """Add the array columns ``words`` (lowercase tokens) and ``template`` (one entry per token)."""
    return (
        df.withColumn("tokens", F.regexp_extract_all(text, F.lit(_token_pattern()), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", _template_entry))
        .drop("tokens")
    )


def is_slot(entry: Column) -> Column:
    return entry.startswith("<")


def _template_entry(token: Column, word: Column) -> Column:
    is_name = (
        (token != word)
        & token.rlike(r"^\p{Lu}.*\p{Ll}")
        & ~word.isin(_SENTENCE_OPENERS)
    )
    return (
        F.when(token.rlike(f"^{_number_pattern()}") | word.isin(_NUMBER_WORDS), NUMBER)
        .when(word.isin(_UNITS), UNIT)
        .when(is_name, NAME)
        .otherwise(word)
    )


def _token_pattern() -> str:
    """Build a regex matching a number, a word, a symbol or one character of a caseless script.

    Caseless scripts are tokenized by character because they often lack spaces between words.
    """
    word = r"[\p{LC}\p{M}]++"
    symbol = r"[\p{Sc}%°]"
    character = r"\p{Lo}\p{M}*+"
    return f"(?! )(?:{_number_pattern()}|{word}|{symbol}|{character})"


def _number_pattern() -> str:
    """Build a regex for digits with separators or a spelled-out number below 100, plus scale words."""

    def any_of(words: list[str]) -> str:
        return rf"(?i:{'|'.join(words)})(?![\p{{LC}}\p{{M}}])"

    digits = r"\p{Nd}++(?:[.,/:]\p{Nd}++)*+"
    separator = r"[\s-]++"
    below_hundred = (
        f"(?>{any_of(_TENS)}(?:{separator}{any_of(_ONES)})?|{any_of(_ONES + _TEENS)})"
    )
    scales = f"(?:{separator}{any_of(_SCALES)}(?:{separator}{below_hundred})?)*+"
    # A lookahead on the first letters rejects most words before the full alternation is tried.
    letters_by_position = (
        "".join(sorted(set(column))) for column in zip(*_ONES, *_TEENS, *_TENS)
    )
    prefix_pattern = "".join(
        f"[{letters}{letters.upper()}]" for letters in letters_by_position
    )
    return f"(?:{digits}|(?={prefix_pattern}){below_hundred}){scales}"
