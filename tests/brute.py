"""Plain-Python versions of the extract and catalog jobs, for small tables read with pandas.

They follow the written rules line by line, without Spark, so that the Spark jobs can be
compared with an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import html
import re

import pandas as pd

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
SYN = {"rental id": "rental_id", "number": "rental_id", "start date": "start_date",
       "end date": "end_date", "startstation name": "startstation_name",
       "start station": "startstation_name", "start station name": "startstation_name",
       "endstation name": "endstation_name", "end station": "endstation_name",
       "end station name": "endstation_name"}
CANON = ["rental_id", "start_date", "end_date", "startstation_name", "endstation_name"]


def split_csv(line: str) -> list[str]:
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"'); j += 2; continue
                    break
                buf.append(line[j]); j += 1
            j += 1  # closing quote (or past the end)
            k = line.find(",", j) if j <= n else -1
            tail = line[j:k] if k >= 0 else line[j:]
            out.append("".join(buf) + tail)
            if k < 0:
                return out
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                out.append(line[i:]); return out
            out.append(line[i:k]); i = k + 1


def token_date(tok):
    m = re.match(r"^([0-9]{1,2})([a-zA-Z]{3,9})([0-9]{2,4})$", tok)
    d, mon, y = int(m.group(1)), m.group(2).lower(), m.group(3)
    if len(mon) == 3:
        names = [x[:3] for x in MONTHS]
    else:
        names = MONTHS
    if mon not in names:
        return None
    month = names.index(mon) + 1
    if len(y) == 4:
        year = int(y)
    elif len(y) == 2:
        year = int(y) + (1900 if int(y) >= 69 else 2000)
    else:
        return None
    try:
        return dt.date(year, month, d)
    except ValueError:
        return None


def catalog_row(url):
    url = re.sub(r"\r$", "", url)
    toks = re.findall(r"[0-9]{1,2}[a-zA-Z]{3,9}[0-9]{2,4}", url)
    m = re.match(r"^[0-9]+[a-z]*", url.split("/")[-1])
    return dict(url=url, passes=re.search(r"usage-stats/.+.csv", url) is not None, tokens=toks,
                first_date=token_date(toks[0]) if toks else None, extract_id=m.group(0) if m else "")


def parse_time(text, month_first=False):
    t = text.strip()
    m = re.match(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$", t)
    try:
        if m:
            a, b = (int(m.group(1)), int(m.group(2)))
            day, month = (b, a) if month_first else (a, b)
            return dt.datetime(int(m.group(3)), month, day, int(m.group(4)), int(m.group(5)), int(m.group(6) or 0))
        m = re.match(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$", t)
        if m:
            return dt.datetime(*[int(m.group(i)) for i in range(1, 6)], int(m.group(6) or 0))
    except ValueError:
        return None
    return None


def coerce_id(text):
    m = re.match(r"^([+-]?[0-9]+)(?:\.0*)?$", text.strip())
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


class Extracts:
    """Current fetches of an extract_lines frame."""

    def __init__(self, lines: pd.DataFrame, month_first=False):
        latest = lines.groupby("url")["fetched_at"].max()
        self.fetches = lines.groupby("url")["fetched_at"].nunique()
        cur = lines[lines.fetched_at == lines.url.map(latest)]
        self.files = {}
        for url, g in cur.groupby("url"):
            g = g.sort_values("line_no")
            texts = [re.sub(r"\r$", "", x) for x in g.line]
            nos = list(g.line_no)
            header = re.sub("^﻿", "", texts[0]) if nos and nos[0] == 1 else None
            recs = [t for n, t in zip(nos, texts) if n > 1 and t != ""]
            self.files[url] = (header, recs)
        self.month_first = month_first

    def layout(self, url):
        header, _ = self.files[url]
        names = header.split(",")
        pos = {}
        for i, n in enumerate(names, 1):
            c = SYN.get(n.lower())
            if c and c not in pos:
                pos[c] = i
        return names, pos

    def typed(self, url):
        names, pos = self.layout(url)
        out = []
        for k, rec in enumerate(self.files[url][1], 1):
            f = split_csv(rec)

            def get(c):
                if c not in pos:
                    return None
                return f[pos[c] - 1] if pos[c] <= len(f) else ""
            idt, st, et = get("rental_id"), get("start_date"), get("end_date")
            out.append(dict(record_no=k, id_text=idt, rental_id=coerce_id(idt) if idt is not None else None,
                            start_text=st, end_text=et,
                            start_date=parse_time(st, self.month_first) if st is not None else None,
                            end_date=parse_time(et, self.month_first) if et is not None else None,
                            start_name=get("startstation_name"), end_name=get("endstation_name")))
        return out

    def verdict(self, url):
        names, pos = self.layout(url)
        if any(c not in pos for c in CANON):
            return "missing_column", 0
        t = self.typed(url)
        bad_ids = sum(1 for r in t if r["rental_id"] is None)
        if bad_ids:
            return "bad_id", bad_ids
        bad_t = sum(1 for r in t if any(r[x] is not None and r[x].strip() != "" and r[y] is None
                                        for x, y in (("start_text", "start_date"), ("end_text", "end_date"))))
        if bad_t:
            return "bad_time", bad_t
        return None, None


def stage_trips(lines, lo, hi):
    x = Extracts(lines)
    ids = {u: catalog_row(u)["extract_id"] for u in x.files}
    counts = pd.Series(list(ids.values())).value_counts()
    rows = []
    for url in x.files:
        i = ids[url]
        if i == "" or counts[i] > 1:
            continue
        t = x.typed(url)
        starts = [r["start_date"] for r in t if r["start_date"] is not None]
        if not starts or not (dt.date.fromisoformat(lo) <= min(starts).date() <= dt.date.fromisoformat(hi)):
            continue
        if x.verdict(url)[0] is not None:
            continue
        for r in t:
            if r["start_date"] is None or r["end_date"] is None:
                continue
            rows.append((r["rental_id"], r["start_date"], r["end_date"], r["start_name"] or None,
                         r["end_name"] or None, i + ".parquet"))
    return rows


def page_links(page_id, text):
    text = re.sub(r"(?is)<!--.*?-->|<script\b.*?</script\s*>", " ", text)
    out = []
    for tag in re.findall(r"(?is)<a\s[^>]*>", text):
        m = re.search(r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)')""", tag)
        if m:
            out.append(html.unescape(m.group(1) if m.group(1) is not None else m.group(2)))
    return [(page_id, i, u) for i, u in enumerate(out, 1)]


def quality_report(lines):
    x = Extracts(lines)
    out = []
    for url in x.files:
        names, pos = x.layout(url)
        t = x.typed(url)
        reason, _ = x.verdict(url)
        ids = [r["rental_id"] for r in t if r["rental_id"] is not None]
        seen, repeated = set(), 0
        for i in ids:
            repeated += i in seen
            seen.add(i)
        named = catalog_row(url)["first_date"]
        early = 0
        if named is not None:
            early = sum(1 for r in t if r["start_date"] is not None and r["start_date"] < dt.datetime.combine(named, dt.time()))
        blank = lambda v: v is not None and v.strip() == ""
        bad_time = sum(1 for r in t if any(r[a] is not None and r[a].strip() != "" and r[b] is None
                                          for a, b in (("start_text", "start_date"), ("end_text", "end_date"))))
        out.append((url, int(x.fetches[url]), len(t), sum(blank(r["start_text"]) for r in t),
                    sum(blank(r["end_text"]) for r in t),
                    sum(1 for r in t if r["id_text"] is not None and r["rental_id"] is None),
                    bad_time, repeated, early, reason is None))
    return out


def header_layouts(lines):
    x = Extracts(lines)
    groups = {}
    for url, (header, _) in x.files.items():
        names = [n.lower() for n in header.split(",")]
        mapped = {SYN.get(n) for n in names}
        missing = sorted(c for c in CANON if c not in mapped)
        g = groups.setdefault(tuple(names), [0, missing])
        g[0] += 1
    return [(list(k), v[0], v[1]) for k, v in groups.items()]


def read_manifest(manifests):
    import json
    out = []
    for mid, wat, body in zip(manifests.manifest_id, manifests.written_at, manifests.body):
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            def day(s):
                if isinstance(s, str) and re.match(r"^\d{4}-\d{2}-\d{2}$", s):
                    try:
                        return dt.date.fromisoformat(s)
                    except ValueError:
                        return None
                return None
            out.append((mid, wat, k, day(v.get("date_from")), day(v.get("date_to")), v.get("dtypes")))
    return out
