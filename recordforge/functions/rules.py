"""Rule sets for standardizing business listings.

Rules are data: each list below is applied in the order written. The
``baseline`` lists reproduce the original mastering job's behaviour exactly,
quirks included; the ``corrected`` lists fix the quirks the baseline is known
for (context-free suffix stripping, substring brand matches, typos).
"""

from __future__ import annotations

import sys
import unicodedata

# Values that the baseline treats as missing. They must match exactly and are
# tested before any trimming, so 'NaN' or two spaces are real values there.
BASELINE_SENTINELS = ("NAN", "nan", "", " ")

# Address rewrites: (Java regular expression, replacement), applied top to
# bottom, each replacing every occurrence in the result of the previous one.
# Street types, then boulevard, highway, compass directions, other types.
ADDRESS_RULES_BASELINE = [
    (r"\bRD\b", "ROAD"),
    (r"\bSTE\b", "SUITE"),
    (r"\bSUITE\s*(\d+)\b", "SUITE $1"),
    (r"\bDR\b", "DRIVE"),
    (r"\b(ST|STE|STR)\b", "STREET"),
    (r"\b(AV|AVE|AVENU)\b", "AVENUE"),
    (r"\bBLVD\b", "BOULEVARD"),
    (r"\bBLVD(\d+)\b", "BOULEVARD $1"),
    (r"\bBLVD(\S+)\b", "BOULEVARD $1"),
    (r"(\S*?)BLVD", "$1 BOULEVARD"),
    (r"\b(HWY|HIGHWY|HGHWY|HWYUS|HWYY|HWYS|USHWY|HWYHWY|KHWY)\b", "HIGHWAY"),
    (r"\bHWY(\d+)\b", "HIGHWAY $1"),
    (r"\bNHWY\b", "N HIGHWAY"),
    (r"\bSHWY\b", "S HIGHWAY"),
    (r"\bWHWY\b", "W HIGHWAY"),
    (r"\bEHWY\b", "E HIGHWAY"),
    (r"\bTHWY\b", "T HIGHWAY"),
    (r"\bMILITARYHWY\b", "MILITARY HIGHWAY"),
    (r"\bFEDERALHWY\b", "FEDERAL HIGHWAY"),
    (r"\bNCHWY\b", "NC HIGHWAY"),
    (r"(\d+)\s*HWY\b", "$1 HIGHWAY"),
    (r"\bHWY(\d+[A-Za-z]?)\b", "$1 HIGHWAY"),
    (r"\bHWYUNIT\b", "HIGHWAY UNIT"),
    (r"\bN\b", "NORTH"),
    (r"\bS\b", "SOUTH"),
    (r"\bE\b", "EAST"),
    (r"\bW\b", "WEST"),
    (r"\bNE\b", "NORTH EAST"),
    (r"\bSE\b", "SOUTH EAST"),
    (r"\bNW\b", "NORTH WEST"),
    (r"\bSW\b", "SOUTH WEST"),
    (r"\bCIR\b", "CIRCLE"),
    (r"\bEST\b", "ESTATE"),
    (r"\b(PKWY|PKY|PKWAY|PWY)\b", "PARKWAY"),
    (r"\b(FWY|FRWY)\b", "FREEWAY"),
    (r"\bLK\b", "LAKE"),
    (r"\bLN\b", "LANE"),
    (r"\bMT\b", "MOUNT"),
    (r"\bPT\b", "POINT"),
    (r"\bWY\b", "WAY"),
]


def _corrected_address_rules():
    """The baseline list with glued suites split and route numbers kept after HIGHWAY."""
    rules = []
    for pattern, replacement in ADDRESS_RULES_BASELINE:
        if pattern == r"\bHWY(\d+[A-Za-z]?)\b":
            replacement = "HIGHWAY $1"
        if pattern == r"(\d+)\s*HWY\b":
            pattern, replacement = r"\b(\d+)\s*HWY\b", "HIGHWAY $1"
        rules.append((pattern, replacement))
        if pattern == r"\bSTE\b":
            rules.append((r"\bSTE(\d+)\b", "SUITE $1"))
    return rules


ADDRESS_RULES_CORRECTED = _corrected_address_rules()

# Legal-form suffixes removed at the end of a name, in three passes. The first
# baseline step (a name longer than four characters ending in the letters INC
# loses them, word boundary or not) is handled separately; every step listed
# here removes the phrase once, with the whitespace before it and any after it.
LEGAL_SUFFIX_PASSES_BASELINE = [
    ["LLC", "CORPORATION", "INCORPORATED", "COMPANY LTD", "CO LTD", "LTD"],
    ["INC", "LLC", "CORPORATION", "CORP", "INCORPORATED", "COMPANY LTD", "CO LTD", "LTD"],
    ["INC", "LLC"],
]

# Whole-word legal forms the corrected profile strips, repeatedly, from the end.
LEGAL_SUFFIX_WORDS_CORRECTED = ["INC", "LLC", "CORP", "CORPORATION", "INCORPORATED", "CO", "LTD"]

# Brand rules. Each rule is (standard name, alternatives); the name becomes the
# standard name when any alternative holds. An alternative is a tuple of tests
# that must all hold: ("prefix", X) means the name starts with X and
# ("contains", X) that X occurs anywhere in it. The first matching rule wins.
BRAND_PREFIX_RULES_BASELINE = [
    ("SUBWAY", [(("prefix", "SUBWAY"),)]),
    ("WALMART", [(("prefix", "WALMART"),), (("prefix", "WAL MART"),)]),
    ("HOLIDAY INN EXPRESS", [(("prefix", "HOLIDAY INN EXPRESS"),)]),
    ("HOLIDAY INN", [(("prefix", "HOLIDAY INN"),)]),
]

BRAND_PATTERN_RULES_BASELINE = [
    ("DUNKIN DONUTS", [(("contains", "DUNKIN DO"),), (("contains", "DUNKIN DU"),), (("prefix", "DUNKIN"),)]),
    ("PIZZA HUT", [(("contains", "PIZZA HUT"),)]),
    ("MCDONALDS", [(("contains", "MCDONALDS"),)]),
    ("DOMINOS PIZZA", [(("contains", "DOMINOS"),)]),
    ("BURGER KING", [(("contains", "BURGER KING"),)]),
    ("WENDYS", [(("contains", "WENDYS"), ("contains", "DBA"))]),
    ("KENTUCKY FRIED CHICKEN", [(("contains", "KENTUCKY FRIED CHICKEN"),), (("contains", "KFC"),)]),
    ("PAPA JOHNS PIZZA", [(("contains", "PAPA JOHNS PIZZA"),)]),
    ("DAIRY QUEEN", [(("contains", "DAIRY QUEEN"),)]),
    ("CHICK FIL A", [(("contains", "CHICK FIL A"),)]),
    ("ARBYS", [(("contains", "ARBYS"),)]),
    ("APPLEBEES NEIGHBORHOOD GRILL AND BAR", [(("contains", "APPLEBEES NEIGHBORHOOD"),)]),
    ("JIMMY JOHNS", [(("contains", "JIMMY JOHNS"),)]),
    ("US PROTECT", [(("contains", "US PROTECT"),), (("contains", "USPROTECT"),), (("prefix", "U S PROTECT"),)]),
    ("UNITED STATES POSTAL SERVICE", [(("contains", "UNITED STATES POSTAL SERVICE"),),
                                      (("contains", "US POSTAL SERVICE"),), (("prefix", "USPS"),)]),
    ("RIO FRESH PRODUCE", [(("contains", "RIO FRESH"),)]),
    ("FRONTERA PRODUCEE", [(("contains", "FRONTERA PRODUCE"),)]),
    ("SLM TRANS", [(("contains", "SLM TRANS"),)]),
    ("UNITED AIRLINES", [(("contains", "UNITED AIRLINES"),)]),
    ("GENERAL MOTORS", [(("contains", "GENERAL MOTORS"),)]),
    ("CVS PHARMACY", [(("contains", "CVS"),)]),
    ("WALGREENS PHARMACY", [(("contains", "WALGREENS"),)]),
    ("7 ELEVEN", [(("contains", "7 ELEVEN"),)]),
    ("QUALITY INN", [(("contains", "QUALITY INN"),)]),
    ("OUTBACK STEAKHOUSE", [(("contains", "OUTBACK STEAKHOUSE"),)]),
    ("SUPER 8 MOTEL", [(("contains", "SUPER 8 MOTEL"),)]),
    ("INTERNATIONAL HOUSE OF PANCAKES", [(("contains", "IHOP"),), (("contains", "INTERNATIONAL HOUSE OF PANCAKES"),)]),
    ("SONIC DRIVE IN", [(("contains", "SONIC DRIVE IN"),)]),
    ("DENNYS", [(("contains", "DENNYS"),)]),
    ("JERSEY MIKES SUBS", [(("contains", "JERSEY MIKES SUBS"),)]),
    ("LITTLE CAESARS", [(("contains", "LITTLE CAESARS"),)]),
    ("ZAXBYS", [(("contains", "ZAXBYS"),)]),
    ("MOES SOUTHWEST GRILL", [(("contains", "MOES SOUTHWEST GRILL"),)]),
    ("BEEF O'BRADYS", [(("contains", "BEEF O BRADYS"),)]),
    ("HUDDLE HOUSE", [(("contains", "HUDDLE HOUSE"),)]),
    ("BLAZE PIZZA", [(("contains", "BLAZE PIZZA"),)]),
]


def _corrected_brand_rules(rules):
    """The baseline brand list with the two broken rules fixed; matching becomes whole-word."""
    fixed = []
    for target, alternatives in rules:
        if target == "MCDONALDS":
            alternatives = [(("contains", "MCDONALDS"),), (("contains", "MC DONALDS"),)]
        if target == "FRONTERA PRODUCEE":
            target = "FRONTERA PRODUCE"
        fixed.append((target, alternatives))
    return fixed


BRAND_PREFIX_RULES_CORRECTED = _corrected_brand_rules(BRAND_PREFIX_RULES_BASELINE)
BRAND_PATTERN_RULES_CORRECTED = _corrected_brand_rules(BRAND_PATTERN_RULES_BASELINE)


def accent_fold_table():
    """Upper-case accented letters of all Unicode and the ASCII letters they fold to.

    A letter folds to the base of its canonical decomposition. Letters without
    an ASCII base (such as Ø or Æ) are absent and are removed later with the
    other non-ASCII characters.
    """
    folded = {}
    for code in range(0xC0, sys.maxunicode + 1):
        base = unicodedata.normalize("NFD", chr(code))[0]
        if "A" <= base <= "Z" and base != chr(code):
            folded[chr(code)] = base
    return "".join(folded), "".join(folded.values())
