"""Column-level cleaning functions.

Every function maps a ``Column`` to a ``Column`` built only from Spark's
built-in expressions, so the whole cleaning stage stays inside whole-stage
codegen and runs as one narrow projection over the scan. Nulls propagate.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordforge.functions import rules as R

FIELDS = ("ENTITY", "ADDRESS", "CITY", "ZIPCODE")

# Whitespace as Java's \s defines it, without the space itself; the no-break space is not included.
_WS = "\t\n\x0b\f\r"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 "
_SYMBOLS = "".join(ch for ch in map(chr, range(128)) if ch not in _LETTERS)


def _drop_symbols(c: Column, folded: str = "", into: str = "") -> Column:
    """Only ASCII letters, digits and spaces, after turning each character of ``folded`` into that of ``into``.

    Characters without a counterpart are dropped in the same pass. That is much faster than a
    regular expression that looks up every character in a class of several ranges.
    """
    return F.regexp_replace(F.translate(c, folded + _SYMBOLS, into), "[^ -~]+", "")


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it.

    Long rule chains belong into such a body: as part of the code that Spark generates for a
    whole stage they make it too long to be compiled, which slows down everything in the stage.
    """
    return F.transform(F.array(value), body)[0]


# ---------------------------------------------------------------- baseline

def null_sentinels(c: Column, sentinels=R.BASELINE_SENTINELS) -> Column:
    """Null a value equal to one of ``sentinels``, compared exactly and before trimming."""
    return F.when(c.isin(*sentinels), F.lit(None).cast("string")).otherwise(c)


def normalize_text(c: Column) -> Column:
    """Collapse whitespace runs to one space, upper-case with full case mapping, trim spaces."""
    return F.trim(F.upper(F.regexp_replace(F.translate(c, _WS, " " * len(_WS)), " {2,}", " ")))


def strip_special(c: Column) -> Column:
    """Delete everything but ASCII letters, digits and space, then trim; inner spaces stay."""
    return F.trim(_drop_symbols(c))


def zip5(c: Column) -> Column:
    """Left-pad with zeros to five characters; longer values keep their first five."""
    return F.lpad(c, 5, "0")


def basic_clean_text(c: Column) -> Column:
    return strip_special(normalize_text(c))


def basic_clean_zip(c: Column) -> Column:
    return zip5(basic_clean_text(c))


def apply_regex_rules(c: Column, rule_list) -> Column:
    """Fold ``(pattern, replacement)`` rules over ``c`` in order."""
    return reduce(lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]), rule_list, c)


def rules_on_frame(df, src: str, out: str, rule_list):
    """Apply regex rules in order to column ``src`` into ``out`` as one nested expression.

    Each rule reads the previous result exactly once, so the expression grows
    linearly with the rule list wherever the optimizer copies it.
    """
    return df.withColumn(out, apply_regex_rules(F.col(src), rule_list))


def address_on_frame(df, src: str, out: str, rule_list):
    """Add ``out``: ``src`` rewritten by the address rules (see :func:`standardize_address`)."""
    return df.withColumn(out, standardize_address(F.col(src), rule_list))


_PLAIN_TEXT = r"^[A-Za-z0-9 ]*$"  # a line end may follow
_WORD_RULE = re.compile(r"^\\b(?:\(([A-Z|]+)\)|([A-Z]+))\\b$")


def _token_rule(pattern: str, replacement: str):
    """The whole words a rule replaces when it is a literal whole-word rule, else None."""
    m = _WORD_RULE.match(pattern)
    if not m or "$" in replacement:
        return None
    return (m.group(1) or m.group(2)).split("|")


def compile_rules(rule_list):
    """Group consecutive literal whole-word rules into single token-lookup steps.

    On text made of ASCII letters, digits and spaces a word boundary falls only
    at a space or an end, so a whole-word rule is a lookup on space-separated
    tokens. Consecutive such rules merge into one lookup as long as no rule
    matches a word an earlier rule of the group produces (then the order
    inside the group cannot matter); every other rule stays a regex step.
    """
    steps, current, produced = [], {}, set()
    for pattern, replacement in rule_list:
        words = _token_rule(pattern, replacement)
        if words is not None and not (set(words) & produced):
            for w in words:
                current.setdefault(w, replacement)
            produced |= set(replacement.split(" "))
            continue
        if current:
            steps.append(("tokens", dict(current)))
            current, produced = {}, set()
        if words is not None:
            for w in words:
                current.setdefault(w, replacement)
            produced |= set(replacement.split(" "))
        else:
            steps.append(("regex", pattern, replacement))
    if current:
        steps.append(("tokens", dict(current)))
    return steps


def rule_marks(rule_list):
    """Letters of which a text must hold some before any rule but a word lookup can apply, and all lookups as one.

    Returns ``(marks, words)``; for a text without the marks, looking up ``words`` once equals all rules in order.
    None when a rule has no letters that every match contains.
    """
    steps, marks = compile_rules(rule_list), set()
    for step in steps:
        if step[0] == "regex":
            literal = re.sub(r"\\.|\[[^]]*\]", " ", step[1])
            letters = re.findall("[A-Z]+", literal)
            if not letters or re.search(r"\||[A-Z)][?*{]", literal):
                return None
            marks.add(max(letters, key=len))
    lookups, words = [step[1] for step in steps if step[0] == "tokens"], {}
    for word in sorted({w for table in lookups for w in table}):
        text = word
        for table in lookups:
            text = " ".join(table.get(w, w) for w in text.split(" "))
        words[word] = text
    marked = lambda text: any(m in text for m in marks)
    marks |= {word for word, text in words.items() if marked(text) and not marked(word)}
    return sorted(marks), {word: text for word, text in words.items() if not marked(word)}


def _token_lookup(c: Column, table: dict) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.array_join(F.transform(F.split(c, " "), lambda w: F.coalesce(F.try_element_at(lookup, w), w)), " ")


def apply_compiled(c: Column, steps) -> Column:
    for step in steps:
        c = _token_lookup(c, step[1]) if step[0] == "tokens" else F.regexp_replace(c, step[1], step[2])
    return c


def standardize_address(c: Column, rule_list=R.ADDRESS_RULES_BASELINE) -> Column:
    """Spell out street types, boulevards, highways, directions and other abbreviations.

    Values of plain letters, digits and spaces (all cleaned values) take the
    compiled form with token lookups; any other value runs every regex rule.
    Both give the same result on plain values. Most values hold nothing that a
    regex rule looks for and take a single lookup.
    """
    fast, known = apply_compiled(c, compile_rules(rule_list)), rule_marks(rule_list)
    if known and known[0] and known[1]:
        fast = F.when(reduce(lambda a, b: a | b, [c.contains(m) for m in known[0]]), fast).otherwise(_token_lookup(c, known[1]))
    return F.when(c.rlike(_PLAIN_TEXT), fast).otherwise(apply_regex_rules(c, rule_list))


def glued_inc(c: Column) -> Column:
    """First baseline suffix step: a name longer than four characters ending in INC loses those letters."""
    return F.when((F.length(c) > 4) & c.endswith("INC"), F.regexp_replace(c, r"INC$", "")).otherwise(c)


def suffix_rules(passes=R.LEGAL_SUFFIX_PASSES_BASELINE):
    """The suffix passes as ordered regex rules, each removing one trailing phrase."""
    return [(r"\s+" + word + r"\s*$", "") for one_pass in passes for word in one_pass]


def strip_legal_suffix(c: Column, passes=R.LEGAL_SUFFIX_PASSES_BASELINE) -> Column:
    """Baseline legal-form removal: a glued trailing INC first, then the ordered passes.

    A name that ends in none of the phrases is left alone at once.
    """
    endings = "|".join(sorted({"INC", *[word for one_pass in passes for word in one_pass]}))
    return F.when(c.rlike(r"(?:" + endings + r")\s*$"), apply_regex_rules(glued_inc(c), suffix_rules(passes))).otherwise(c)


def _test(c: Column, kind: str, phrase: str, whole_words: bool) -> Column:
    found = c.startswith(phrase) if kind == "prefix" else c.contains(phrase)
    if whole_words:  # searched for as plain text first, which rules out nearly every name
        body = re.escape(phrase)
        pattern = ("^" if kind == "prefix" else r"\b") + body + r"\b"
        return found & c.rlike(pattern)
    return found


def apply_brand_rules(c: Column, rule_list, whole_words: bool = False) -> Column:
    """Replace the whole name by the standard name of the first rule that matches.

    For whole words, one search for the first phrase of every alternative tells most names that no rule matches.
    """
    if not whole_words:
        return _first_brand(c, rule_list, whole_words)
    chain = _let(c, lambda name: _first_brand(name, rule_list, whole_words))
    phrases = "|".join(sorted({re.escape(alt[0][1]) for _, alternatives in rule_list for alt in alternatives}))
    return F.when(c.rlike(rf"\b(?:{phrases})"), chain).otherwise(c)


def _first_brand(c: Column, rule_list, whole_words: bool) -> Column:
    chain = None
    for target, alternatives in rule_list:
        cond = reduce(
            lambda a, b: a | b,
            [reduce(lambda x, y: x & y, [_test(c, k, p, whole_words) for k, p in alt]) for alt in alternatives],
        )
        chain = F.when(cond, F.lit(target)) if chain is None else chain.when(cond, F.lit(target))
    return chain.otherwise(c)


def brand_prefix(c: Column, rule_list=R.BRAND_PREFIX_RULES_BASELINE, whole_words=False) -> Column:
    return apply_brand_rules(c, rule_list, whole_words)


def brand_pattern(c: Column, rule_list=R.BRAND_PATTERN_RULES_BASELINE, whole_words=False) -> Column:
    return apply_brand_rules(c, rule_list, whole_words)


# --------------------------------------------------------------- corrected

_ACCENTS_FROM, _ACCENTS_TO = R.accent_fold_table()
_SPACES = _WS + "\u00a0/-"
_PLAIN_WORDS = r"^[A-Za-z0-9]++(?: [A-Za-z0-9]++)*+\z"


def corrected_text(c: Column) -> Column:
    """Upper-case, fold accents, hyphen and slash to space, drop other symbols, collapse, trim; empty is null.

    So is NAN in any case, when nothing but whitespace surrounds it.
    """
    up = F.upper(F.replace(c, F.lit("ß"), F.lit("")))
    plain = _drop_symbols(up, _ACCENTS_FROM + _SPACES, _ACCENTS_TO + " " * len(_SPACES))
    out = F.when(c.rlike(r"^[\s\u00A0]*(?i:NAN)[\s\u00A0]*\z"), "").otherwise(F.trim(F.regexp_replace(plain, " {2,}", " ")))
    cleaned = _let(out, lambda text: F.when(text != "", text))
    return F.when(c.rlike(_PLAIN_WORDS) & (F.upper(c) != "NAN"), F.upper(c)).otherwise(cleaned)


def corrected_zip(c: Column) -> Column:
    """First run of digits in the raw ZIP, zero-padded or cut to five; null when there is none."""
    return F.lpad(F.nullif(F.regexp_extract(c, r"(\d+)", 1), F.lit("")), 5, "0")


def corrected_strip_suffix(c: Column, words=R.LEGAL_SUFFIX_WORDS_CORRECTED) -> Column:
    """Remove trailing whole-word legal forms, any number of them, never emptying the name."""
    alternatives = "|".join(sorted(words, key=len, reverse=True))
    stripped = F.regexp_replace(c, r"^(.*?\S)(?:\s+(?:" + alternatives + r"))+$", "$1")
    return F.when(c.rlike(r"\s(?:" + alternatives + r")$"), stripped).otherwise(c)


def corrected_address(c: Column) -> Column:
    return standardize_address(c, R.ADDRESS_RULES_CORRECTED)
