"""A plain-Python reading of extract members, written independently of the Spark jobs.

It parses each member with ElementTree and applies the register's rules in the
most direct way, so the Spark results can be checked row by row on small tables.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree as ET

GML = "http://www.opengis.net/gml/3.2"
APP = "urn:test:app"
WRAP = f'<w xmlns:gml="{GML}" xmlns:app="{APP}" xmlns:xlink="http://www.w3.org/1999/xlink">'

NAME_STATUS = ["hovednavn", "sidenavn", "undernavn", "historisk"]
SPELL_STATUS = ["vedtatt", "godkjent", "vedtattnavneledd", "internasjonal", "uvurdert", "foreslått", "historisk"]
BIG = 2**31 - 1


def a(tag):
    return f"{{{APP}}}{tag}"


def g(tag):
    return f"{{{GML}}}{tag}"


def parse_member(xml: str):
    root = ET.fromstring(WRAP + xml + "</w>")
    fm = root.find(g("featureMember"))
    return fm.find(a("Sted")) if fm is not None else None


def text(el, tag):
    c = el.find(a(tag)) if el is not None else None
    return None if c is None else (c.text or "")


def to_int(s):
    if s is None:
        return None
    try:
        v = int(s.strip())
    except ValueError:
        return None
    return v if -2**31 <= v < 2**31 else None


def rank(value, ordered):
    if value is None:
        return BIG
    v = value.lower()
    return ordered.index(v) + 1 if v in ordered else BIG


def usable(s):
    return s is not None and any(not ch.isspace() for ch in s)


def names(sted):
    out = []
    for i, sn in enumerate([n for wrap in sted.findall(a("stedsnavn")) for n in wrap.findall(a("Stedsnavn"))]):
        spellings = []
        for j, sk in enumerate([s for w in sn.findall(a("skrivemåte")) for s in w.findall(a("Skrivemåte"))]):
            spellings.append(dict(pos=j + 1, text=text(sk, "komplettskrivemåte"), status=text(sk, "skrivemåtestatus"),
                                  number=text(sk, "skrivemåtenummer")))
        out.append(dict(pos=i + 1, status=text(sn, "navnestatus"), language=text(sn, "språk"),
                        number=text(sn, "stedsnavnnummer"), spellings=spellings))
    return out


def best_spelling(spellings):
    best = None
    for s in spellings:
        if not usable(s["text"]):
            continue
        n = to_int(s["number"])
        key = (rank(s["status"], SPELL_STATUS), BIG if n is None else n)
        if best is None or key < best[0]:
            best = (key, s)
    return None if best is None else best[1]


def chosen(sted):
    prio = text(sted, "språkprioritering")
    langs = [p.strip().lower() for p in prio.split("-") if p.strip()] if prio is not None else []
    best = None
    for n in names(sted):
        b = best_spelling(n["spellings"])
        if b is None:
            continue
        lang = n["language"].lower() if n["language"] is not None else None
        lr = langs.index(lang) + 1 if lang in langs else BIG
        num = to_int(n["number"])
        key = (rank(n["status"], NAME_STATUS), lr, BIG if num is None else num)
        if best is None or key < best[0]:
            best = (key, n, b)
    if best is None:
        return None
    _, n, b = best
    return dict(name=b["text"], language=n["language"], name_status=n["status"], spelling_status=b["status"])


def raw_points(sted):
    """(srsName, pos) per gml:Point under posisjon then multipunkt, document order."""
    out = []
    for container in sted.findall(a("posisjon")) + sted.findall(a("multipunkt")):
        def walk(el, inherited):
            srs = el.get("srsName", inherited)
            if el.tag == g("Point"):
                p = el.find(g("pos"))
                out.append((srs, None if p is None else (p.text or "")))
            for c in el:
                walk(c, srs)
        walk(container, None)
    return out


def coord(tok):
    return Decimal(tok).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def points(sted):
    pts = []
    for _, pos in raw_points(sted):
        if pos is None:
            continue
        toks = pos.split()
        pts.append((coord(toks[0]), coord(toks[1])))
    return pts


def inside(p):
    return Decimal(57) <= p[0] <= Decimal(72) and Decimal(4) <= p[1] <= Decimal(32)


def timestamp(s):
    if s is None:
        return None
    try:
        d = datetime.fromisoformat(s.strip())
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def features(members):
    """(extract_file, position, Sted element) of every feature row, in file order."""
    out = []
    for m in sorted(members, key=lambda r: (r["extract_file"], r["position"])):
        xml = m["xml"]
        if m["position"] == 0 or xml.lstrip().startswith("</gml:FeatureCollection"):
            continue
        out.append((m["extract_file"], m["position"], parse_member(xml)))
    return out


def staged(members, types=("fjell", "topp")):
    keys = {t.lower() for t in types}
    places, pts = {}, {}
    for f, pos, sted in features(members):
        ftype = text(sted, "navneobjekttype")
        if ftype is None or ftype.lower() not in keys:
            continue
        p = points(sted)
        if not all(inside(x) for x in p):
            continue
        pid = text(sted, "stedsnummer")
        c = chosen(sted)
        kom = sted.find(a("kommune"))
        k = kom.find(a("Kommune")) if kom is not None else None
        places[(f, pid)] = (
            f, pid, c["name"], c["language"], c["name_status"], c["spelling_status"], ftype,
            text(sted, "navneobjektgruppe") or "", text(k, "kommunenummer"), text(k, "kommunenavn"),
            text(k, "fylkesnummer"), text(k, "fylkesnavn"), timestamp(text(sted, "oppdateringsdato")), len(p))
        for i, q in enumerate(p):
            pts[(f, pid, i)] = (f, pid, i, q[0], q[1])
    return list(places.values()), list(pts.values())


def chosen_names(members):
    out = set()
    for f, _, sted in features(members):
        pid = text(sted, "stedsnummer")
        c = chosen(sted) if sted is not None else None
        if pid is None or c is None:
            continue
        out.add((f, pid, c["name"], c["language"], c["name_status"], c["spelling_status"]))
    return out


def metadata(members):
    out = {}
    for m in members:
        if m["position"] == 0:
            ns = re.search(r'xmlns:app="([^"]*)"', m["xml"])
            segs = ns.group(1).rstrip("/").split("/") if ns else None
            out[m["extract_file"]] = f"{segs[-2]} {segs[-1]}" if segs and len(segs) >= 2 else None
    first = {}
    for f, _, sted in features(members):
        if f not in first:
            ts = timestamp(text(sted, "datauttaksdato"))
            if ts is not None:
                first[f] = ts
    return {f: (spec, first.get(f)) for f, spec in out.items()}


def funnel(members, usable_heights, types=("fjell", "topp"), floor=100):
    """Reason per distinct (file, place id), first reason that applies; counts per reason."""
    keys = {t.lower() for t in types}
    per_place = {}
    for f, _, sted in features(members):
        pid = text(sted, "stedsnummer") if sted is not None else None
        ftype = text(sted, "navneobjekttype") if sted is not None else None
        if ftype is None or ftype.lower() not in keys:
            r = 0
        else:
            pts = []
            for _, pos in raw_points(sted):
                if pos is None:
                    continue
                toks = pos.split()
                try:
                    pts.append((coord(toks[0]), coord(toks[1])))
                except (IndexError, ArithmeticError, ValueError):
                    pts.append((None, None))
            if any(p[0] is None or p[1] is None or not inside(p) for p in pts):
                r = 1
            elif not pts:
                r = 2
            else:
                hs = [usable_heights[p] for p in pts if p in usable_heights]
                if not hs:
                    r = 3
                else:
                    top = max(hs)
                    r = 4 if (floor is not None and top < floor) or not (-10 <= top <= 2600) else 5
        key = (f, pid)
        per_place[key] = min(per_place.get(key, 9), r)
    names = ["type", "extent", "no_point", "no_usable_height", "below_floor", "admitted"]
    out = {}
    for r in per_place.values():
        out[names[r]] = out.get(names[r], 0) + 1
    return out
