"""Replace PII with format-preserving pseudonyms, using native Spark expressions with no Python UDFs.

Each value is matched by regex, validated, encoded as digits, permuted under a secret and rendered in its original
format. Pseudonyms are valid too: card numbers pass the Luhn check, dates exist and IP addresses have four octets.
Equal values get the same pseudonym in every document, regardless of separators, and different values never collide.
Anyone with the secret can reverse the permutation, and the secret is visible in Spark's query plans and event logs.
"""

import string
import warnings
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from creditroll.llm import feistel
from creditroll.llm.corpus import doc_id
from creditroll.llm.expressions import let, matches

SECRET_SETTING = "spark.creditroll.pseudonyms.secret"
_INSECURE_DEFAULT_SECRET = "for trials only"

# Takes digits and their radices, and returns the permuted digits.
Cipher = Callable[[Column, Column], Column]

# There are 73,049 days from 1900 to 2099, which is the product of these two radices.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (4297, 17)
# Date formats, keyed by separator.
_DATE_LAYOUTS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}
_NATIONAL_PHONE_DIGITS = 10
_UNISSUED_AREA = 666
# Characters are permuted within these alphabets. The uppercase and lowercase alphabets are the same size, so values
# that differ only in case remain linkable.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)


def _extract_digits(value: Column) -> Column:
    return matches(value, r"\d").cast("array<long>")


def _permute_digits(cipher: Cipher, digits: Column) -> Column:
    return cipher(digits, array_repeat(lit(10), size(digits)))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of ``pattern`` with the corresponding elements of ``replacements``."""
    segments = split(text, pattern)
    replacements = replacements.cast("array<string>")
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = aggregate(
        transform(reverse(payload), weight_digit),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return pmod(-total, lit(10))


def _pseudonymise_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a card number, preserving the first digit (industry identifier) and recomputing the check digit."""
    digits = _extract_digits(value)
    n_digits = size(digits)
    is_valid = n_digits.between(13, 19) & (
        _luhn_check_digit(F.slice(digits, 1, n_digits - 1)) == element_at(digits, -1)
    )
    payload = concat(
        F.slice(digits, 1, 1), _permute_digits(cipher, F.slice(digits, 2, n_digits - 2))
    )
    return when(
        is_valid,
        let(
            payload,
            lambda permuted: _replace_matches(
                value, r"\d", array_append(permuted, _luhn_check_digit(permuted))
            ),
        ),
    )


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise at most the last ten digits, so a number remains linkable with or without its country code.

    The first digit of the country code is always preserved.
    """
    digits = _extract_digits(value)
    n_digits = size(digits)
    prefix_length = greatest(
        n_digits - _NATIONAL_PHONE_DIGITS, value.startswith("+").cast("int")
    )
    new_digits = concat(
        F.slice(digits, 1, prefix_length),
        _permute_digits(cipher, F.slice(digits, prefix_length + 1, n_digits)),
    )
    return when(n_digits.between(8, 15), _replace_matches(value, r"\d", new_digits))


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNISSUED_AREA) & (group > 0) & (serial > 0)
    )
    digits = array(
        area - 1 - (area > _UNISSUED_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= _UNISSUED_AREA).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(is_valid, let(cipher(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    lower_bounds = transform(
        octets, lambda octet: element_at(lit([0, 10, 100]), length(octet))
    )
    radices = transform(
        octets, lambda octet: element_at(lit([10, 90, 156]), length(octet))
    )
    offsets = zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    is_valid = array_min(
        zip_with(offsets, radices, lambda offset, radix: offset.between(0, radix - 1))
    )
    new_octets = zip_with(
        cipher(offsets, radices),
        lower_bounds,
        lambda offset, low: (offset + low).cast("string"),
    )
    return when(is_valid, array_join(new_octets, "."))


def _pseudonymise_date(value: Column, cipher: Cipher) -> Column:
    """Map a date from 1900 to 2099 to another date in that range, consistently across formats."""

    def apply_format(build_expr: Callable[[str], Column]) -> Column:
        return coalesce(
            *[
                when(value.contains(sep), build_expr(fmt))
                for sep, fmt in _DATE_LAYOUTS.items()
            ]
        )

    def extract_field(pattern: str) -> Column:
        return apply_format(
            lambda fmt: substring(value, fmt.index(pattern) + 1, len(pattern))
        )

    epoch, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def format_date(permuted: Column) -> Column:
        return apply_format(
            lambda fmt: date_format(
                date_add(epoch, (permuted[0] * low_radix + permuted[1]).cast("int")),
                fmt,
            )
        )

    def permute_day(day_offset: Column) -> Column:
        permuted = cipher(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(permuted, format_date),
        )

    return let(
        datediff(
            concat_ws(
                "-", extract_field("yyyy"), extract_field("MM"), extract_field("dd")
            ).try_cast("date"),
            epoch,
        ),
        permute_day,
    )


def _pseudonymise_characters(value: Column, cipher: Cipher) -> Column:
    """Permute each character within its alphabet, leaving characters outside all alphabets unchanged."""

    def find_alphabet(char: Column) -> Column:
        return coalesce(
            get(
                F.filter(
                    lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(char)
                ),
                0,
            ),
            char,
        )

    def permute_characters(alphabets: Column) -> Column:
        indices = zip_with(
            matches(value, "."),
            alphabets,
            lambda char, alphabet: position(char, alphabet) - 1,
        )
        permuted = cipher(
            indices, transform(alphabets, lambda alphabet: length(alphabet))
        )
        return array_join(
            zip_with(
                alphabets,
                permuted,
                lambda alphabet, index: substring(alphabet, (index + 1).cast("int"), 1),
            ),
            "",
        )

    return let(transform(matches(value, "."), find_alphabet), permute_characters)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        matches(concat(account, country, lit("00")), r"\w"), lit(0), update_remainder
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    permuted = _replace_matches(
        account,
        r"\w",
        matches(_pseudonymise_characters(replace(account, lit(" ")), cipher), "."),
    )
    new_iban = let(
        permuted,
        lambda new_account: concat(
            country, _iban_check_digits(country, new_account), new_account
        ),
    )
    return when(
        substring(value, 3, 2) == _iban_check_digits(country, account), new_iban
    )


def _pseudonymise_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an email's local part and host, preserving the top-level domain."""
    tld = concat(lit("."), substring_index(value, ".", -1))
    return concat(
        _pseudonymise_characters(left(value, length(value) - length(tld)), cipher), tld
    )


def _pseudonymise_credential(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a credential, preserving its label or key prefix."""
    prefix = regexp_extract(value, f"^(?:{_CREDENTIAL_LABEL}|{_KEY_PREFIX})", 0)
    return concat(
        prefix, _pseudonymise_characters(substr(value, length(prefix) + 1), cipher)
    )


class PiiType(NamedTuple):
    """A PII type: a Java regex and a function that returns a match's pseudonym, or null if the match is invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


# A credential starts with either an assignment or a well-known access key prefix.
_CREDENTIAL_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?: ?= ?["']?|["']?: ?["'])"""
)
_KEY_PREFIX = r"(?:AKIA|ghp_|sk_live_)(?=[A-Za-z0-9]{16})"

PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        _pseudonymise_email,
    ),
    PiiType(
        "credential",
        rf"(?:{_CREDENTIAL_LABEL}|{_KEY_PREFIX})[A-Za-z0-9_+/-]{{8,}}+",
        _pseudonymise_credential,
    ),
    PiiType(
        "bank_account",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)\b",
        _pseudonymise_iban,
    ),
    PiiType(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
        _pseudonymise_ip_address,
    ),
    PiiType(
        "date", r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}", _pseudonymise_date
    ),
    PiiType("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}(?![./-]\d)",
        _pseudonymise_phone,
    ),
)

# A match must begin at the start of a word and must not end inside a number. The lookahead checks for features that
# every PII type has in its first word, which avoids trying all the patterns on ordinary words.
_PII_PREFILTER = r"(?=[(+\d]|\p{L}{1,64}+(?:[\d@_%+=\"':-]|\.\S| =)|AKIA)"
_PII_PATTERN = rf"(?<![\p{{L}}\p{{N}}]){_PII_PREFILTER}(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES)})(?!\d)"


def get_secret(spark: SparkSession) -> str:
    """Return the session's secret. If unset, warn and use an insecure default whose pseudonyms anyone can reverse."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SECRET_SETTING} is not set, so these pseudonyms protect nothing.",
            stacklevel=2,
        )
    return secret or _INSECURE_DEFAULT_SECRET


def pseudonymise_text(text: Column, secret: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymised ``text`` and the PII types (``kinds``) of the replaced values, in order.

    If ``inverse`` is set, restore the original values from their pseudonyms.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")

    def pseudonymise_match(value: Column) -> Column:
        def add_branch(fallback: Column, pii_type: PiiType) -> Column:
            def cipher(digits: Column, radices: Column) -> Column:
                return feistel.permute(
                    digits, radices, f"{secret},{pii_type.name}", inverse
                )

            outcome = struct(
                lit(pii_type.name).alias("kind"),
                pii_type.pseudonym(value, cipher).alias("new"),
            )
            return when(value.rlike(f"^(?:{pii_type.pattern})$"), outcome).otherwise(
                fallback
            )

        return struct(
            value.alias("old"),
            reduce(add_branch, reversed(PII_TYPES), lit(None)).alias("outcome"),
        )

    def apply_replacements(candidates: Column) -> Column:
        replacements = transform(
            candidates,
            lambda candidate: coalesce(candidate["outcome"]["new"], candidate["old"]),
        )
        replaced_types = F.filter(
            candidates["outcome"], lambda outcome: outcome["new"].isNotNull()
        )["kind"]
        new_text = when(
            size(replaced_types) > 0, _replace_matches(text, _PII_PATTERN, replacements)
        ).otherwise(text)
        return struct(new_text.alias("text"), replaced_types.alias("kinds"))

    return let(
        transform(matches(coalesce(text, lit("")), _PII_PATTERN), pseudonymise_match),
        apply_replacements,
    )


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``doc_id, text, n_replaced, kinds`` for every row, pseudonymising values that match ``PII_TYPES``.

    Matches that fail validation are left unchanged. Texts are scanned in full and keep their length; a null or
    empty text is returned unchanged with empty ``kinds``. Duplicate rows and null ids get no special handling, and
    extra columns are ignored.
    """
    result_df = docs.select(
        doc_id(), pseudonymise_text(col("text").cast("string"), secret).alias("new")
    )
    return result_df.select(
        "doc_id",
        "new.text",
        size("new.kinds").cast("long").alias("n_replaced"),
        "new.kinds",
    )


def with_pseudonyms(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise the ``text`` column as ``pseudonymise`` does, leaving all other columns unchanged."""
    return docs.withColumn(
        "text", pseudonymise_text(col("text").cast("string"), secret)["text"]
    )
