"""PII type definitions: candidate extraction patterns and the labelers that vote on the matches.

The patterns use possessive quantifiers and only match from the start of a character run, so they
take linear time and constant stack space on pathological inputs such as a million digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

# Gazetteers, written as regex alternations.
_MAIL_DOMAINS = "com|org|net|edu|gov|info|io|uk|de|fr|es"
_FILE_TYPES = "png|jpg|jpeg|gif|svg|webp|css|js"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|62|65"
_RESERVED_IP_PREFIXES = r"0|10|127|255|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])"
_COUNTRY_CALLING_CODES = (
    "1|7|2[07]|3[0-469]|35[1-9]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
)
_TOLL_FREE_CODES = "800|833|844|855|866|877|888"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_EXAMPLE_SSNS = "078-05-1120|123-45-6789|219-09-9999"
_TOKEN_PREFIXES = "AIza|AKIA|gh[opsu]_|github_pat_|glpat-|hf_|[rs]k_live_|xox[bp]-"
_STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
_ORGANIZATION_KEYWORDS = (
    "Bank|Company|Foundation|Inc|Institute|License|Ltd|School|University"
)
_PERSONAL_NAMES = (
    "Ahmed|Alice|Andrew|Antonio|Barbara|Brown|Carlos|Carmen|Charles|Daniel|David|Davis|Dubois|"
    "Elizabeth|Emily|Emma|Fatima|Fischer|Garcia|García|George|Hans|Jacques|James|Jane|Jennifer|"
    "Jessica|John|Johnson|Jones|José|Joseph|Juan|Julia|Klaus|Kumar|Laura|Linda|López|Maria|María|"
    "Marie|Martin|Martínez|Mary|Michael|Miller|Mohammed|Müller|Nguyen|Olivia|Patel|Patricia|Paul|"
    "Peter|Pierre|Richard|Robert|Rodríguez|Sarah|Schmidt|Schneider|Singh|Smith|Sophie|Susan|Taylor|"
    "Thomas|Wang|William|Williams|Wilson|Zhang"
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_CONTEXT_FILLER = r"\W*(?:(?:address|at|is|me|no|number|on|to|us)\b\W*){0,3}\z"
# An unprefixed key is indistinguishable from a checksum, so only match keys with an issuer prefix.
_PREFIXED_KEY_PATTERN = (
    r"^(?:[A-Z]{4}[A-Z0-9]{16}\z|[a-z]{2,6}[_-](?=[^A-Z]*+[A-Z]).{20})"
)
_CREDENTIAL_CONTEXT_PATTERN = rf"(?i)(?:(?:access|api|secret)[ _-]?key|bearer|password|secret|token){_CONTEXT_FILLER}"


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``pattern`` extracts candidates from texts that match the cheaper ``trigger`` prefilter. Each
    labeler maps a candidate to true, false, or null (abstain); ``context`` receives the preceding
    text instead. If ``certain`` is set, a positive vote from the ``regex`` labeler overrides the
    classifier.
    """

    name: str
    trigger: str
    pattern: str
    regex: Labeler
    gazetteer: Labeler
    context: Labeler
    certain: bool = False


def make_regex_labeler(yes: str = "(?!)", no: str = "(?!)") -> Labeler:
    """Build a labeler that returns false if ``no`` matches, true if only ``yes`` does, else null."""
    return lambda value: F.when(value.rlike(no), False).when(value.rlike(yes), True)


def make_context_labeler(yes: str, no: str) -> Labeler:
    """Build a labeler that checks for context keywords immediately before the candidate."""
    return make_regex_labeler(
        rf"(?i)\b(?:{yes})\b{_CONTEXT_FILLER}", rf"(?i)\b(?:{no})\b{_CONTEXT_FILLER}"
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0), F.lit(0), update_mod97
        )
        == 1
    )


_EMAIL_CONTEXT_LABELER = make_context_labeler(
    "contact|e-?mail|from|mail|mailto|write", "image|img|install|src"
)
_PHONE_CONTEXT_LABELER = make_context_labeler(
    "call|cell|dial|fax|mobile|phone|tel|telephone", "invoice|isbn|order|total"
)

PII_TYPES = (
    PiiType(
        "email",
        trigger="@",
        pattern=rf"{_EMAIL_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=make_regex_labeler(yes="@"),
        gazetteer=make_regex_labeler(
            rf"(?i)\.(?:{_MAIL_DOMAINS})\z", rf"(?i)\.(?:{_FILE_TYPES})\z"
        ),
        context=_EMAIL_CONTEXT_LABELER,
        certain=True,
    ),
    PiiType(
        "ip",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        regex=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}\z"),
        gazetteer=make_regex_labeler(no=rf"^(?:{_RESERVED_IP_PREFIXES})\."),
        context=make_context_labeler(
            "client|from|host|ip|server", "build|release|section|v|version"
        ),
        certain=True,
    ),
    PiiType(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        regex=_is_card_number,
        gazetteer=lambda value: _extract_digits(value).rlike(
            rf"^(?=.{{15,19}}\z)(?:{_CARD_ISSUERS})"
        ),
        context=make_context_labeler(
            "amex|card|mastercard|visa", "invoice|isbn|order|serial|tracking"
        ),
        certain=True,
    ),
    PiiType(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        regex=lambda value: F.length(_extract_digits(value)).between(8, 15),
        gazetteer=make_regex_labeler(
            rf"^\+(?:{_COUNTRY_CALLING_CODES}).{{7,18}}\z", r"^\+0"
        ),
        context=_PHONE_CONTEXT_LABELER,
        certain=True,
    ),
    PiiType(
        "local_phone",
        trigger="[0-9]",
        pattern=(
            r"[(0-9](?<![\w+(].|[0-9][ .-].)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![ .-]?\d)"
        ),
        regex=make_regex_labeler(
            yes=r"^(?:\([2-9]\d\d\) |[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}\z"
        ),
        gazetteer=make_regex_labeler(no=rf"^\(?(?:{_TOLL_FREE_CODES})\b"),
        context=_PHONE_CONTEXT_LABELER,
    ),
    PiiType(
        "ssn",
        trigger="[0-9]",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
        gazetteer=make_regex_labeler(no=_EXAMPLE_SSNS),
        context=make_context_labeler(
            "social security|ssn", "invoice|order|part|serial"
        ),
    ),
    PiiType(
        "iban",
        trigger="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        regex=_is_iban,
        gazetteer=make_regex_labeler(no=f"^(?!{_IBAN_COUNTRIES})"),
        context=make_context_labeler(
            "account|iban|konto|transfer", "key|serial|tracking"
        ),
    ),
    PiiType(
        "address",
        trigger="[0-9]",
        pattern=r"[0-9](?<![\w.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        regex=make_regex_labeler(no=r"^0"),
        gazetteer=lambda value: value.rlike(rf"\p{{L}} (?:{_STREET_TYPES})\b"),
        context=make_context_labeler(
            "address|deliver|lives?|resides|ship", "chapter|page|version"
        ),
    ),
    PiiType(
        "credential",
        trigger="[0-9]",
        pattern=r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        regex=make_regex_labeler(
            yes=_PREFIXED_KEY_PATTERN, no=r"^[0-9_-]++\z|(.)\1{7}"
        ),
        gazetteer=make_regex_labeler(
            yes=f"^(?:{_TOKEN_PREFIXES})", no="(?i)example|placeholder|your"
        ),
        context=lambda left_context: left_context.rlike(_CREDENTIAL_CONTEXT_PATTERN),
    ),
    PiiType(
        "spelled_email",
        trigger=r"[\[(]at[\])]",
        pattern=rf"{_EMAIL_LOCAL_PART} ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        regex=make_regex_labeler(yes=r"[\[(]dot[\])]"),
        gazetteer=lambda value: value.rlike(rf"(?i)\b(?:{_MAIL_DOMAINS})\z"),
        context=_EMAIL_CONTEXT_LABELER,
    ),
    PiiType(
        "name",
        trigger=r" \p{Lu}",
        pattern=(
            r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})(?<!Call|Contact|Dear|Dr|Hello|Hi|Mrs?|Ms|The)"
            r"(?: \p{Lu}\p{Ll}++){1,2}"
        ),
        regex=make_regex_labeler(
            no=rf"\b(?:{_ORGANIZATION_KEYWORDS}|{_STREET_TYPES})\b"
        ),
        gazetteer=lambda value: value.rlike(rf"(?:^| )(?:{_PERSONAL_NAMES})(?: |\z)"),
        context=make_context_labeler(
            "contact|dear|dr|mrs?|ms|name|prof|regards|signed|sincerely", "the"
        ),
    ),
)
