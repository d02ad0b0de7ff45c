"""Owner groups, look-through and list yield against the same rules in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from ownerlens import catalog
from ownerlens.operators import ownership
from ownerlens.session import read_table
from ownerlens.sources.state_store import SCHEMAS

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def plain_groups(companies, owners):
    held = {c.id: {o.name.lower().strip() for o in owners if o.company_id == c.id and o.is_natural_person} - {""}
            for c in companies if c.is_qualified}
    groups = []
    for lead, names in held.items():
        joined = [g for g in groups if g[1] & names]
        groups = [g for g in groups if not g[1] & names]
        groups.append(({lead}.union(*[g[0] for g in joined]), names.union(*[g[1] for g in joined])))
    return {(lead, min(g), len(g), len(names)) for g, names in groups for lead in g}


def plain_look_through(companies, owners):
    named, held = defaultdict(list), defaultdict(set)
    for c in companies:
        named[c.name.lower().strip()].append(c)
    for o in owners:
        held[o.company_id].add((o.name.lower().strip(), bool(o.is_natural_person)))
    out = set()
    for c in companies:
        if not c.pdf_parsed:
            continue
        seen, todo, people, loose = {c.id}, [c.id], set(), set()
        while todo:
            for name, person in held[todo.pop()]:
                fits = named[name]
                if person:
                    people.add(name)
                elif len(fits) == 1 and fits[0].pdf_parsed:
                    if fits[0].id not in seen:
                        seen.add(fits[0].id)
                        todo.append(fits[0].id)
                else:
                    loose.add(name)
        good = len(people) <= 2 and not loose
        out.add((c.id, len(seen) - 1, len(people), len(loose), good, good and not c.is_qualified))
    return out


def check(companies, owners):
    rows, held = companies.collect(), owners.collect()
    for query, plain in ((ownership.lead_owner_groups, plain_groups), (ownership.ownership_look_through, plain_look_through)):
        got = [tuple(r) for r in query(companies, owners).collect()]
        assert set(got) == plain(rows, held) and len(got) == len(set(got))


def test_stored_tables(spark, odd):
    check(read_table(spark, odd, "companies"), read_table(spark, odd, "shareholders"))


@pytest.mark.parametrize("seed", [1, 2])
def test_long_chains_and_circles(spark, seed):
    """Made-up companies: a chain of 40, a circle, one owner in a third of all, and random links."""
    draw = random.Random(seed)
    companies = [(i, None, f"Firma {i}" if i != 150 else "FIRMA 149 ", None, None, None, "", True, draw.random() < 0.9, None,
                  1, 0, 0.5, draw.choice([True, True, False, None]), T0, T0) for i in range(160)]
    owners = [(i, f" firma {i + 1}", False) for i in range(40)] + [(50, "Firma 51", False), (51, "Firma 50", False)]
    owners += [(i, f"P{k}", True) for i in range(60, 100) for k in (i, i + 1)] + [(i, "Viel Besitz", True) for i in range(100, 150)]
    owners += [(draw.randrange(160), f"Firma {draw.randrange(170)}", False) for _ in range(60)]
    owners += [(draw.randrange(160), f"p{draw.randrange(300)} ", True) for _ in range(80)] + [(3, " ", True), (5, "Firma 5", False)]
    owners += owners[:20]
    rows = [(k, c, name, None, person, "table", T0) for k, (c, name, person) in enumerate(owners)]
    check(spark.createDataFrame(companies, SCHEMAS["companies"]), spark.createDataFrame(rows, SCHEMAS["shareholders"]))


def test_no_companies(spark):
    check(*(spark.createDataFrame([], SCHEMAS[t]) for t in ("companies", "shareholders")))


def test_list_yield(spark, odd):
    stored = {}
    for c in sorted(read_table(spark, odd, "companies").collect(), key=lambda c: -c.id):
        stored[c.name, c.register_num or ""] = c

    def fate(pair):
        if (c := stored.get(pair)) is None:
            return "unseen"
        if c.pdf_parsed:
            return "qualified" if c.is_qualified else "rejected"
        if c.dk_downloaded:
            return "unparsed" if c.pdf_path is not None else "no_list"
        return "pending" if pair[1] else "no_register"

    pairs = {(r.path, r.name, r.register_num) for r in catalog.company_import(spark, odd).collect()}
    counts = Counter((path, fate(pair)) for path, *pair in pairs for pair in [tuple(pair)])
    got = catalog.list_yield_report(spark, odd).collect()
    assert len(got) == read_table(spark, odd, "list_files").count()
    for r in got:
        fates = r.asDict()
        path, total = fates.pop("path"), fates.pop("companies")
        assert total == sum(fates.values()) and all(n == counts[path, f] for f, n in fates.items())
