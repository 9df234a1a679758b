"""Format-preserving PII pseudonymization, implemented with Spark built-in functions only.

Candidates are matched by regex, then validated by check digits or range checks. Each pseudonym comes from a keyed
permutation of the valid values of that format. Equal values therefore map to the same pseudonym across documents
and runs, distinct values never collide, and no mapping table is stored or shuffled.

This is pseudonymization, not anonymization: anyone with the key, or with access to a query plan built with it, can
recover the original values.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.llm.expressions import let
from qrelmill.llm.feistel import DIGITS, LETTERS_AND_DIGITS, FeistelCipher
from qrelmill.llm.tables import read_corpus_table

# Session config entry for the cipher key. Spark redacts entries with "secret" in their name from its logs.
SECRET_CONF_KEY = "spark.qrelmill.pseudonyms.secret"
# This key is public, so use it only for demo runs.
DEMO_KEY = "public trial key"

# Dates are permuted within the 270 * 270 days starting at this date, a range that ends in 2099.
_MIN_DATE = "1900-01-01"
_DAY_RADIX = 270

# SSN area numbers range from 1 to 899 excluding this one; groups go up to 99 and serials up to 9999.
_UNUSED_SSN_AREA = 666

# A matched number must not be part of a word or of a longer number.
_LEFT_BOUNDARY = r"(?<![\p{L}\d])(?<!\d[.-])"
_RIGHT_BOUNDARY = r"(?![\p{L}\d]|[.-]\d)"

_OCTET = r"(?:0|[1-9]\d{0,2})"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
# Dots (including after padding) and at signs are part of a secret only if more secret characters follow.
_SECRET_STEP = r"(?:[\w+/-]|=*+[.@]++(?=[\w+/-]))"
# A secret must contain a digit. Bare IP addresses are excluded, since their pseudonyms may differ in length.
_SECRET = (
    rf"(?=[\w+/-])(?!\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!{_SECRET_STEP}))"
    rf"(?=(?:(?!\d){_SECRET_STEP})*+\d){_SECRET_STEP}{{8,}}+"
)
_ACCESS_KEY_PREFIX = "A[KS]IA"
# Calling codes have one digit in zones 1 and 7. For other zones, the first two digits are preserved.
_CALLING_CODE = r"\+(?:[17]|\d\d)|1(?=[ .(-])"

# Text that does not match this prefilter has no candidates, so it skips the full regex.
_PREFILTER_PATTERN = rf"[\d@]|{_ACCESS_KEY_PREFIX}"


@dataclass(frozen=True)
class PiiType:
    """A PII type: a regex for candidates and a pseudonym function that returns null for invalid ones."""

    name: str
    pattern: str
    pseudonym: Callable[[FeistelCipher, Column], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace every valid `PII_TYPES` match in `text`, and list the matched types in order in `replaced`.

    All other characters are preserved, so text without PII is unchanged and null text stays null. Rows are
    processed independently, and duplicate rows are preserved.
    """
    return _replace_pii(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize`, given the same key."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True))


def get_session_key(spark: SparkSession) -> str:
    """Return the cipher key from the session config, falling back to `DEMO_KEY`."""
    return spark.conf.get(SECRET_CONF_KEY, DEMO_KEY)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and PII types of the replaced values."""
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_session_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        "replaced",
    )


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    text = F.col("row.text")
    pii_pattern = "|".join(pii_type.pattern for pii_type in PII_TYPES)

    def build_replacement(value: Column) -> Column:
        def try_pii_type(pii_type: PiiType) -> Column:
            def tag_if_valid(pseudonym: Column) -> Column:
                return F.when(
                    pseudonym.isNotNull(),
                    F.struct(
                        pseudonym.alias("text"), F.lit(pii_type.name).alias("kind")
                    ),
                )

            return F.when(
                value.rlike(f"^(?:{pii_type.pattern})$"),
                let(pii_type.pseudonym(cipher, value), tag_if_valid),
            )

        unchanged = F.struct(
            value.alias("text"), F.lit(None).cast("string").alias("kind")
        )
        return F.coalesce(*map(try_pii_type, PII_TYPES), unchanged)

    candidates = F.when(
        text.rlike(_PREFILTER_PATTERN),
        F.regexp_extract_all(text, F.lit(pii_pattern), 0),
    ).otherwise(F.array())
    packed = docs.drop("replaced").select(F.struct("*").alias("row"))
    packed = packed.select(
        "row",
        F.explode(F.array(F.transform(candidates, build_replacement))).alias("found"),
    )
    segments = F.zip_with(
        F.split(text, pii_pattern),
        "found.text",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    rewritten_text = F.when(F.size("found") > 0, F.array_join(segments, "")).otherwise(
        text
    )
    return packed.select(
        F.col("row").withField("text", rewritten_text).alias("row"),
        F.array_compact("found.kind").alias("replaced"),
    ).select("row.*", "replaced")


def _pseudonymize_email(cipher: FeistelCipher, address: Column) -> Column:
    """Pseudonymize everything except the top-level domain, since a domain can also identify a person."""
    without_tld = F.regexp_replace(address, r"\.[^.]+$", "")
    return F.overlay(
        address, cipher.characters(without_tld, LETTERS_AND_DIGITS, "email"), 1
    )


def _pseudonymize_secret(cipher: FeistelCipher, assignment: Column) -> Column:
    prefix_pattern = f"{_SECRET_LABEL}|{_ACCESS_KEY_PREFIX}"
    return _transform_after_prefix(
        prefix_pattern,
        assignment,
        lambda secret: cipher.characters(secret, LETTERS_AND_DIGITS, "secret"),
    )


def _pseudonymize_phone(cipher: FeistelCipher, number: Column) -> Column:
    return _transform_after_prefix(
        _CALLING_CODE,
        number,
        lambda national_number: cipher.characters(national_number, DIGITS, "phone"),
    )


def _pseudonymize_card(cipher: FeistelCipher, number: Column) -> Column:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    permuted = _transform_after_prefix(
        r"\d", payload, lambda account: cipher.characters(account, DIGITS, "card")
    )
    return F.when(
        _append_luhn_digit(payload) == number, let(permuted, _append_luhn_digit)
    )


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = F.regexp_extract_all(F.reverse(payload), F.lit(r"\d"), 0).cast(
        "array<int>"
    )
    total = F.aggregate(
        F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _pseudonymize_iban(cipher: FeistelCipher, iban: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two mod-97 check digits."""
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))

    def build_iban(bban: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast(
                    "int"
                )
                % 97
            )

        characters = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        return F.concat(
            country,
            F.format_string(
                "%02d", 98 - F.aggregate(characters, F.lit(0), update_remainder)
            ),
            bban,
        )

    permuted = cipher.characters(account, LETTERS_AND_DIGITS, "iban")
    return F.when(build_iban(account) == iban, let(permuted, build_iban))


def _pseudonymize_ssn(cipher: FeistelCipher, number: Column) -> Column:
    area, group, serial = (_extract_numbers(number)[index] for index in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNUSED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    ranks = F.array(
        area - 1 - (area > _UNUSED_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= _UNUSED_SSN_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid, let(cipher.digits(ranks, F.lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_ip_address(cipher: FeistelCipher, address: Column) -> Column:
    permuted = cipher.digits(_extract_numbers(address), F.lit([256] * 4), "ip")
    return F.when(
        F.array_max(_extract_numbers(address)) < 256,
        F.array_join(permuted.cast("array<string>"), "."),
    )


def _make_date_pii_type(layout: str) -> PiiType:
    """Build the PII type for one date format. All formats share a permutation, so dates map consistently."""
    fields = re.findall(r"\w+", layout)

    def pseudonymize_date(cipher: FeistelCipher, date_str: Column) -> Column:
        year, month, day = (
            _extract_numbers(date_str)[fields.index(name)]
            for name in ("yyyy", "MM", "dd")
        )
        rank = F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), F.lit(_MIN_DATE)
        )
        permuted = cipher.digits(
            F.array(F.floor(rank / _DAY_RADIX), rank % _DAY_RADIX),
            F.lit([_DAY_RADIX] * 2),
            "day",
        )
        new_rank = let(
            permuted, lambda digits: digits[0] * _DAY_RADIX + digits[1]
        ).cast("int")
        new_date = F.date_add(F.lit(_MIN_DATE), new_rank)
        parts = {
            "yyyy": F.year(new_date),
            "MM": F.month(new_date),
            "dd": F.day(new_date),
        }
        template = re.sub(r"\w+", lambda match: f"%0{len(match[0])}d", layout)
        return F.when(
            rank.between(0, _DAY_RADIX**2 - 1),
            F.format_string(template, *(parts[name] for name in fields)),
        )

    pattern = re.sub(r"\w+", lambda match: rf"\d{{{len(match[0])}}}", re.escape(layout))
    return PiiType(
        "date",
        rf"{_LEFT_BOUNDARY}{pattern}(?:{_RIGHT_BOUNDARY}|(?=T\d))",
        pseudonymize_date,
    )


def _extract_numbers(value: Column) -> Column:
    return F.split(value, r"\D").cast("array<int>")


def _transform_after_prefix(
    prefix: str, value: Column, transform: Callable[[Column], Column]
) -> Column:
    """Preserve any leading match of the regex `prefix`, and apply `transform` to the rest of the value."""
    return F.concat(
        F.regexp_extract(value, f"^(?:{prefix})", 0),
        transform(F.regexp_replace(value, f"^(?:{prefix})", "")),
    )


# If two patterns match at the same position, the first listed takes precedence. Matching runs in linear time:
# quantifiers are bounded, except in a secret, which never backtracks and ends before the next one starts.
PII_TYPES = (
    PiiType(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        rf"{_SECRET_LABEL}{_SECRET}|\b{_ACCESS_KEY_PREFIX}[A-Z\d]{{16}}\b",
        _pseudonymize_secret,
    ),
    PiiType(
        "iban",
        rf"{_LEFT_BOUNDARY}[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}}(?: \d{{1,3}})?){_RIGHT_BOUNDARY}",
        _pseudonymize_iban,
    ),
    PiiType(
        "ip_address",
        rf"(?<![\p{{L}}\d])(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?![\p{{L}}\d]|\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiType(
        "card",
        rf"{_LEFT_BOUNDARY}(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_RIGHT_BOUNDARY}",
        _pseudonymize_card,
    ),
    PiiType(
        "social_security",
        rf"{_LEFT_BOUNDARY}\d{{3}}-\d\d-\d{{4}}{_RIGHT_BOUNDARY}",
        _pseudonymize_ssn,
    ),
    *map(_make_date_pii_type, ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy")),
    PiiType(
        "phone",
        rf"{_LEFT_BOUNDARY}(?:(?:\+1[ .-]?|1[ .-])?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+[1-9](?:[ -]?\(?\d\)?){{6,13}}\d){_RIGHT_BOUNDARY}",
        _pseudonymize_phone,
    ),
)
