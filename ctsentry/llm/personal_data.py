"""Personal data in texts: known forms, and names, addresses and numbers that labelers agree on.

Emails, IP addresses, cards and phone numbers of a valid form are always found.
Names, postal addresses and other long numbers are judged by weak supervision.
Labelers (patterns, word lists, words around the candidate) vote on every candidate
of the corpus; for each kind, expectation-maximisation over the counts of vote patterns
estimates how far each labeler can be trusted; a naive Bayes classifier over the shape
of a candidate and its surroundings learns from the result and decides. Everything runs in Spark's own
functions; only tables bounded by the number of patterns reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctsentry.llm.expressions import let, total

KINDS = ["email", "ip", "card", "phone", "name", "address", "number"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Possessive quantifiers and look-behinds keep these linear on long runs of one kind of
# character; what they match is the same as without.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
          r"(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Groupings that show where a number ends: cards, phones, identity numbers.
_GROUPED = (r"(?:[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}"
            r"|(?:\+[0-9]{1,3}[\x20.-]?|1[\x20.-])?(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}[\x20.-])"
            r"[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}-[0-9]{4}"
            r"|0[1-9](?:[\x20.-][0-9]{2}){4}|0[1-9][0-9]{1,3}[\x20-][0-9]{5,8})(?![.-]?[0-9])")
#: One of these, or digits up to the next of these or up to a space after seven digits in a row.
_NUMBER = (rf"(?<![0-9]){_GROUPED}|[+(]?(?<![0-9])[0-9](?=[\x20().0-9-]{{5}})[0-9]*+"
           rf"(?:(?!(?<=[0-9]{{7}})[\x20(]|\x20++{_GROUPED})[\x20().-]++[0-9]++)*+")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Characters before and after a candidate that are searched for telling words.
CONTEXT = 30
#: Characters that can lie within a span; after any other one a text may be cut.
_WITHIN = r"[\p{L}\p{N}\p{M}._%+@\x20()'’,-]"
#: About this many characters are searched at a time, so that long lists take linear time.
_BLOCK = rf"(?s).{{1,4096}}+{_WITHIN}*+.?"
_ABOUT_PEOPLE = r"(?i)\b(?:phone|tel|call|fax|mobile|contact|card|account|ssn|passport|iban|visa)"
_ABOUT_THINGS = r"(?i)\b(?:isbn|doi|order|version|page|total|invoice|serial|item|rfc|no)\b"
_CARD_PREFIX = r"^(?:4|5[1-5]|3[47]|6011|65)"

#: Titles, usual first names and street words in English, German, French and Spanish.
_TITLES = (r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?"
           r"|Doña|Don)\b\.?")
_FIRST_NAMES = "(?:" + "|".join("""
    Adam Alan Albert Alejandro Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne
    Anthony Antoine Antonio Barbara Benjamin Bernd Brian Camille Carlos Carmen Carol Catherine
    Charles Charlotte Christian Christine Christopher Claire Claudia Daniel David Deborah Diego
    Donna Edward Elena Elizabeth Emily Emma Eric Eva Fernando Francisco Frank François Gabriel
    George Hannah Hans Heinz Helen Helga Henry Isabel Isabelle Jack Jacques James Jane Javier Jean
    Jennifer Jessica Joan Johannes John Jonathan Jorge José Joseph Juan Julia Julie Jürgen
    Karen Karl Katharina Kevin Klaus Laura Linda Lisa Louis Lucía Luis Manuel Margaret Maria
    María Marie Mark Markus Martin Mary Matthew Michael Michel Miguel Monika Nancy Nicolas Nicole
    Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard
    Robert Sabine Samuel Sandra Sarah Sofía Sophie Stefan Stephen Steven Susan Susanne Thomas
    Ursula William Wolfgang""".split()) + r")\b"
_WORD = r"\p{Lu}[\p{L}'’-]*\p{Ll}"
#: Words that begin a sentence rather than a name.
_OPENERS = (r"(?:A|An|And|As|Ask|At|But|By|Call|Contact|Dear|For|From|Hello|Hi|If|In|It|Meet|Of|On|Or|See"
            r"|Tell|Thanks|The|This|To|When|With|Write)\b")
_INITIAL = r"(?:\p{Lu}\.\x20)?"
#: A title or a usual first name opens a name; so may any other word that neither follows.
_NAME = (rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:{_TITLES}\x20(?:{_TITLES}\x20)?{_WORD}"
         rf"|{_FIRST_NAMES}\x20{_INITIAL}{_WORD}"
         rf"|(?!{_OPENERS}){_WORD}\x20(?!{_TITLES}|{_FIRST_NAMES}){_INITIAL}{_WORD})"
         rf"(?:\x20{_WORD})?(?!\p{{L}})")
_STREET = (r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Terrace"
           r"|Way|Place)\b")
_STREET_BEFORE = r"(?:[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo)\b"
_ADDRESS = (rf"(?<![\p{{L}}\p{{N}}])(?:[0-9]{{1,5}}[A-Za-z]?,?\x20(?:{_WORD}\x20){{1,3}}{_STREET}"
            rf"|[0-9]{{1,5}},?\x20{_STREET_BEFORE}(?:\x20\p{{L}}+){{0,3}}\x20{_WORD}(?!\p{{L}})"
            rf"|{_STREET_BEFORE}(?:\x20\p{{L}}+){{0,3}}\x20{_WORD},?\x20[0-9]{{1,5}}(?![0-9])"
            r"|\p{Lu}\p{Ll}+(?:straße|strasse|str\.|weg|platz|allee|gasse)\x20[0-9]{1,4}[a-z]?"
            r"(?![\p{L}\p{N}])"
            rf"|[0-9]{{1,5}}[A-Za-z]?,?(?:\x20{_WORD}){{2,3}}(?!\p{{L}}))")
_ANY_STREET = rf"{_STREET}|{_STREET_BEFORE}|(?:straße|strasse|str\.|weg|platz|allee|gasse)\x20"
_PLACES = (r"\b(?:Street|Avenue|Road|University|College|School|Hospital|Airport|Station|Bridge|County"
           r"|Island|Museum|Park|Prize|Company|Inc|Ltd|GmbH|Foundation|License|Public|General|Software"
           r"|System|Project|Version|Chapter|Section|North|South|East|West|New|United)\b")
#: Endings of usual nouns, and small words that follow verbs.
_NOUNS = r"(?:tion|sion|ment|ness|ity|ism|ence|ance|ing|ology|ware|\b(?:Up|Out|Off|Down|Over))\b"
_REPEATED = r"\b(\p{L}+)\x20\1\b"
_MONTHS = (r"\b(?:January|February|March|April|May|June|July|August|September|October|November"
           r"|December)\b")
_BEFORE_NAMES = (r"(?i)\b(?:by|from|dear|contact|ask|call|meet|named|author|signed|name|with|regards"
                 r"|thanks)[\s,:]+$")
_AFTER_NAMES = r"^,?\s(?:said|says|wrote|writes|was born|lives|lived|told|joined|works|called)\b"
_BEFORE_PLACES = r"(?i)\b(?:at|address|live[sd]?|visit|ship|deliver|located|office|home)\b[^.;]*$"
_AFTER_PLACES = r"^,?\s(?:[0-9]{4,5}\b|\p{Lu}[\p{L}\x20]+,?\s[A-Z]{0,2}\s?[0-9]{4,5}\b)"
_BEFORE_COUNTS = r"(?i)\b(?:page|chapter|version|figure|table|section|vol|no|in|since)\b\.?\s*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: let(
        c.cast("long") * (1 + i % 2), lambda n: n - F.when(n > 9, 9).otherwise(0)))
    return total(doubled) % 10 == 0


def _spans(text: Column, pattern: str, valid, item, kind: str) -> Column:
    """``item(match, start, end)`` of every valid match, in order.

    A match has its ``value`` and the text up to its neighbours, ``gap`` before and ``after`` it.

    What lies between matches gives their places; only valid ones are gathered.
    """
    pairs = let(F.split(text, pattern, -1), lambda gaps: F.arrays_zip(
        gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        F.slice(gaps, 2, F.size(gaps)).alias("after")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["value"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(
            pair["value"].isNotNull() & valid(pair["value"]),
            F.concat(state["found"], F.array(item(pair, start, end))))
            .otherwise(state["found"]).alias("found"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")),
                       step, lambda state: state["found"])


def known_forms(text: Column) -> Column:
    """Spans of valid emails, IPv4 addresses, cards and phone numbers."""

    def of_kind(kind: str, pattern: str, valid) -> Column:
        return _spans(text, pattern, valid, lambda match, start, end: F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")), SPANS)

    none = F.array().cast(SPANS)
    numbers = F.concat(
        of_kind("ip", _IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        of_kind("card", _CARD, lambda v: let(_digits(v), lambda d: F.when(
            F.length(d).between(13, 19), passes_luhn(d)).otherwise(F.lit(False)))),
        of_kind("phone", _PHONE, lambda v: F.length(_digits(v)).between(9, 15)))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), of_kind("email", _EMAIL, lambda v: F.lit(True)))
        .otherwise(none),
        F.when(text.rlike(r"[0-9]{2}|[0-9][. -][0-9]|\+[0-9]"), numbers).otherwise(none))


def _vote(yes: Column, no: Column) -> Column:
    """+ (personal), - (not) or 0."""
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _around(c: Column) -> Column:
    """What the words around a number are about; those before it count first."""

    def about(words: Column) -> Column:
        return F.when(words.rlike(_ABOUT_PEOPLE), "+").when(words.rlike(_ABOUT_THINGS), "-")

    return F.coalesce(about(c["before"]), about(F.regexp_extract(c["after"], r"^[^.,;\n]*", 0)),
                      F.lit("0"))


def _number_votes(c: Column) -> list[Column]:
    """Votes by form and by context.

    One labeler knows phones, identity numbers and cards: a number is one of them at most, and
    labelers that never agree would be taken for unreliable.
    """
    value, digits = c["value"], _digits(c["value"])
    size = F.length(digits)
    known = (value.rlike(r"^(?:\+[0-9]{1,3}[ -]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"
                         r"|^[0-9]{3}-[0-9]{2}-[0-9]{4}$")
             | size.between(13, 19) & digits.rlike(_CARD_PREFIX) & passes_luhn(digits))
    other = (value.rlike(r"\.[0-9]+\.[0-9]+\.|\.$|[ .-]{2}|^(?:19|20)[0-9]{2}[-. ][0-9]{2}[-. ][0-9]{2}")
             | (size < 9) | size.between(13, 19) & ~passes_luhn(digits))
    return [_vote(known, other), _around(c)]


def _number_shape(c: Column) -> list[Column]:
    """Length, marks between digits, check digit and context."""
    digits = _digits(c["value"])
    size = F.length(digits)
    marks = F.regexp_replace(c["value"], "[0-9]", "")
    return [
        F.when(size < 9, "short").when(size < 12, "phone").when(size < 15, "long")
        .when(size < 17, "card").otherwise("longer"),
        F.when(marks == "", "plain").when(marks.rlike(r"^[+(]"), "phone")
        .when(marks.rlike(r"^(.)\1*$"), "even").otherwise("mixed"),
        F.when(size < 13, "0").when(passes_luhn(digits), "+").otherwise("-"),
        _around(c),
    ]


def _name_votes(c: Column) -> list[Column]:
    """Votes by lists of titles, first names and things, by the form and by context."""
    value = c["value"]
    return [
        _vote(value.rlike(rf"^(?:{_TITLES}\x20|{_FIRST_NAMES})")
              & ~value.rlike(rf"{_PLACES}|{_NOUNS}"), value.rlike(_PLACES)),
        _vote(value.rlike(r"\x20\p{Lu}\.\x20"), value.rlike(rf"{_NOUNS}|{_REPEATED}")),
        _vote(c["before"].rlike(_BEFORE_NAMES) | c["after"].rlike(_AFTER_NAMES),
              c["before"].rlike(r"(?i)\b(?:the|an?|this|our)\s$")),
    ]


def _name_shape(c: Column) -> list[Column]:
    """How the name opens, then the votes."""
    return [F.when(c["value"].rlike(rf"^{_TITLES}\x20"), "title").otherwise("word"), *_name_votes(c)]


def _address_votes(c: Column) -> list[Column]:
    """Votes by words for streets, the number, and context before and after."""
    value = c["value"]
    return [
        _vote(value.rlike(_ANY_STREET), value.rlike(rf"{_MONTHS}|{_NOUNS}|{_REPEATED}")),
        _vote(value.rlike(r"[0-9][A-Za-z]\b"), value.rlike(r"\b(?:1[5-9]|20)[0-9]{2}\b")),
        _vote(c["before"].rlike(_BEFORE_PLACES), c["before"].rlike(_BEFORE_COUNTS)),
        _vote(c["after"].rlike(_AFTER_PLACES), F.lit(False)),
    ]


#: By kind: the pattern of candidates, how many digits they have, their votes and their shape.
JUDGED = {
    "name": (_NAME, (0, 0), _name_votes, _name_shape),
    "address": (_ADDRESS, (1, 5), _address_votes, _address_votes),
    "number": (_NUMBER, (7, 19), _number_votes, _number_shape),
}


def candidates(text: Column, kind: str = "number") -> Column:
    """Places that may hold personal data of a kind of ``JUDGED``, with their votes and shape."""
    pattern, digits, votes, shape = JUDGED[kind]
    found = "array<struct<kind:string,start:int,end:int,votes:string,shape:string>>"

    def item(match: Column, start: Column, end: Column) -> Column:
        described = F.struct(match["value"].alias("value"),
                             F.right(match["gap"], F.lit(CONTEXT)).alias("before"),
                             F.left(match["after"], F.lit(CONTEXT)).alias("after"))
        return let(described, lambda c: F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
            F.concat(*votes(c)).alias("votes"),
            F.concat_ws(" ", F.lit(kind), *shape(c)).alias("shape")))

    return F.when(text.rlike(pattern), _spans(
        text, pattern, lambda v: F.length(_digits(v)).between(*digits), item, found)).otherwise(
        F.array().cast(found))


#: What is expected of a labeler before any text is read, as counts of votes on personal data
#: and on other candidates: it seldom speaks for the wrong side.
EXPECTED_VOTES = {"+": (4.0, 0.5), "0": (5.5, 35.0), "-": (0.5, 14.5)}


def vote_posteriors(counts: dict[str, float], rounds: int = 200) -> dict[str, float]:
    """How likely each pattern of votes means personal data, by expectation-maximisation.

    The labelers are taken as independent given the truth; they start out as
    equally reliable. ``counts`` tells how often each pattern occurs. A pattern in which
    no labeler speaks for personal data counts as none, so that the rest stay what they mean.
    """
    belief = {p: 1 / (1 + math.exp(-1.5 * (p.count("+") - p.count("-")))) if "+" in p else 0.0
              for p in counts}
    size = sum(counts.values())
    for _ in range(rounds):
        share = (sum(counts[p] * belief[p] for p in counts) + 1) / (size + 2)
        ratios = []
        for labeler in range(len(next(iter(counts), ""))):
            ratio = {}
            for vote in "+0-":
                own = [p for p in counts if p[labeler] == vote]
                expected_yes, expected_no = EXPECTED_VOTES[vote]
                yes = sum(counts[p] * belief[p] for p in own) + expected_yes
                no = sum(counts[p] * (1 - belief[p]) for p in own) + expected_no
                ratio[vote] = math.log(yes / (size * share + 10)) - math.log(
                    no / (size * (1 - share) + 50))
            ratios.append(ratio)
        odds = math.log(share / (1 - share))
        new = {p: 1 / (1 + math.exp(-max(-500, min(500, odds + sum(
            r[v] for r, v in zip(ratios, p)))))) for p in counts}
        new = {p: b if "+" in p else 0.0 for p, b in new.items()}
        moved = max((abs(new[p] - belief[p]) for p in counts), default=0)
        belief = new
        if moved < 1e-6:
            break
    return belief


def fit_shapes(documents: DataFrame, least: float = 0.5) -> list[str]:
    """Shapes of candidates that are more likely than ``least`` personal data in this corpus.

    Candidates of all documents are counted by votes and shape, which have a fixed
    number of values.
    """
    found = F.flatten(F.transform(_blocks(F.coalesce("text", F.lit(""))), lambda part: F.concat(
        *[candidates(part, kind) for kind in JUDGED])))
    rows = (documents.select(F.explode(found).alias("c"))
                     .groupBy("c.kind", "c.votes", "c.shape").agg(F.count(F.lit(1)).alias("n"))
                     .collect())
    return sorted(shape for kind in JUDGED for shape in personal_shapes(
        [(r["votes"], r["shape"], r["n"]) for r in rows if r["kind"] == kind], least))


def personal_shapes(rows: list[tuple[str, str, int]], least: float) -> set[str]:
    """The shapes among ``(votes, shape, count)`` that a naive Bayes classifier accepts.

    It takes the parts of a shape as independent and learns from what the votes say. Shapes
    that no labeler ever speaks for are not accepted.
    """
    by_votes: dict[str, float] = {}
    for votes, _, n in rows:
        by_votes[votes] = by_votes.get(votes, 0) + n
    belief = vote_posteriors(by_votes)
    yes, no = {"": 1.0}, {"": 1.0}
    for votes, shape, n in rows:
        for place in ["", *enumerate(shape.split(" "))]:
            yes[place] = yes.get(place, 1.0) + n * belief[votes]
            no[place] = no.get(place, 1.0) + n * (1 - belief[votes])

    def odds(shape: str) -> float:
        return math.log(yes[""] / no[""]) + sum(
            math.log(yes[part] / (yes[""] + 4)) - math.log(no[part] / (no[""] + 4))
            for part in enumerate(shape.split(" ")))

    return {shape for votes, shape, _ in rows
            if belief[votes] > 0 and odds(shape) > math.log(least / (1 - least))}


def _blocks(text: Column) -> Column:
    """``text`` in parts that no span reaches over; without such places a part grows."""
    return F.regexp_extract_all(text, F.lit(_BLOCK), F.lit(0))


def _found(text: Column, shapes: list[str]) -> Column:
    """All spans of a text, numbers of the given shapes only where nothing else lies."""

    def accepted(kind: str) -> Column:
        own = [shape for shape in shapes if shape.startswith(f"{kind} ")]
        if not own:
            return F.array().cast(SPANS)
        return F.transform(
            F.filter(candidates(text, kind), lambda c: c["shape"].isin(own)),
            lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"),
                               c["end"].alias("end")))

    return let(F.concat(known_forms(text), accepted("name"), accepted("address")),
               lambda known: F.concat(known, F.filter(
                   accepted("number"), lambda c: ~F.exists(
                       known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))))
               ).cast(SPANS)


def find_personal_data(documents: DataFrame, shapes: list[str]) -> DataFrame:
    """``documents`` with ``personal_data``: kind, start and end (exclusive) of each span.

    Spans come by kind, then by start, and count code points. ``shapes`` are those of names,
    addresses and numbers that ``fit_shapes`` accepts. Null and empty texts hold none. A column
    ``personal_data`` is replaced.
    """
    ranked = "array<struct<rank:int,start:int,end:int,kind:string>>"

    def step(state: Column, block: Column) -> Column:
        moved = F.transform(_found(block, shapes), lambda s: F.struct(
            F.array_position(F.lit(KINDS), s["kind"]).cast("int").alias("rank"),
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"),
            s["kind"].alias("kind")))
        return F.struct((state["at"] + F.char_length(block)).alias("at"),
                        F.concat(state["found"], F.array(moved)).alias("found"))

    spans = F.aggregate(
        _blocks(F.coalesce("text", F.lit(""))),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{ranked}>").alias("found")), step,
        lambda state: F.transform(F.sort_array(F.flatten(state["found"])), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    kept = [f"`{c}`" for c in documents.columns if c.lower() != "personal_data"]
    return documents.select(*kept, spans.cast(SPANS).alias("personal_data"))


def masked(text: Column, shapes: list[str]) -> Column:
    """``text`` with the kind of each piece of personal data in its place; null stays null."""
    parts = F.transform(_blocks(text), lambda part: let(
        _found(part, shapes), lambda spans: mask(part, spans)))
    return F.array_join(parts, "")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlaps become one."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["parts"], F.array(
                F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                F.concat(F.lit("<"), span["kind"], F.lit(">"))))).otherwise(state["parts"])
            .alias("parts"))

    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        step, lambda state: F.concat(F.array_join(state["parts"], ""),
                                     F.substring(text, state["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
