"""A plain-Python reading of article records, used only to check the Spark ingest.

It walks each record with the standard library's ElementTree and applies the
field rules literally, one record at a time.  It is slow and single-machine on
purpose: it is the brute-force version the distributed ingest is compared with.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def kids(el, name):
    return [c for c in list(el) if local(c.tag) == name] if el is not None else []


def kid(el, name):
    found = kids(el, name)
    return found[0] if found else None


def text(el) -> str:
    return "".join(el.itertext())


def parse(xml: str):
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def record_id(identifier):
    if identifier is None:
        return None
    tail = identifier.strip(" \t\n\r\f\v").rsplit(":", 1)[-1]
    if re.fullmatch(r"[0-9]+", tail):
        value = int(tail)
        return value if value < 2**63 else None
    return None


def _paragraphs(container):
    return [t for t in (text(p) for p in kids(container, "p")) if t != ""]


def _sections(container):
    out = []
    for sec in kids(container, "sec"):
        ps = [t for t in (text(p) for p in kids(sec, "p")) if t != ""]
        if ps:
            out.append(ps)
    return out


def _assemble(container):
    if container is None:
        return None
    return " ".join(_paragraphs(container)) + " " + " ".join(" ".join(s) for s in _sections(container))


def article(xml: str, source_file: str):
    """The article fields of one record, or None when it is not a well-formed article."""
    root = parse(xml)
    if root is None:
        return None
    art = kid(kid(root, "metadata"), "article")
    if art is None:
        return None
    header = kid(root, "header")
    ident = kid(header, "identifier")
    meta = kid(kid(art, "front"), "article-meta")
    title_el = kid(kid(meta, "title-group"), "article-title")
    abstracts = kids(meta, "abstract")
    body = kid(art, "body")
    cats = []
    for g in kids(kid(meta, "article-categories"), "subj-group"):
        cats.extend(text(s) for s in kids(g, "subject"))
    groups = kids(meta, "contrib-group")
    affs = {}
    for g in groups:
        for a in kids(g, "aff"):
            c, i = kid(a, "country"), kid(a, "institution")
            affs[a.get("id")] = (text(c) if c is not None else None, text(i) if i is not None else None)
    authors, affiliations = None, None
    if groups:
        authors, affiliations = [], []
        for g in groups:
            for c in kids(g, "contrib"):
                name = kid(c, "name")
                if c.get("contrib-type") != "author" or name is None:
                    continue
                parts = [kid(name, "given-names"), kid(name, "surname")]
                parts = [text(p) for p in parts if p is not None and text(p) != ""]
                authors.append(" ".join(parts))
                affiliations.append(
                    [affs[x.get("rid")] for x in kids(c, "xref") if x.get("rid") in affs]
                )
    pc = kid(kid(meta, "counts"), "page-count")
    if pc is None or pc.get("count") is None:
        pc = kid(kid(art, "counts"), "page-count")
    raw = pc.get("count") if pc is not None else None
    pages = None
    if raw is not None and re.fullmatch(r"\s*[0-9]+\s*", raw):
        pages = int(raw.strip())
        pages = pages if pages < 2**31 else None
    figs = sum(1 for el in art.iter() if local(el.tag) == "fig")
    day = re.search(r"(\d{4}-\d{2}-\d{2})_\d{4}-\d{2}-\d{2}", source_file.rsplit("/", 1)[0])
    return {
        "id": record_id(text(ident) if ident is not None else None),
        "harvest_day": day.group(1) if day else None,
        "source_file": source_file,
        "title": text(title_el) if title_el is not None else None,
        "abstract": _assemble(abstracts[0]) if abstracts else None,
        "body": _assemble(body),
        "paragraphs": _paragraphs(body),
        "sections": _sections(body),
        "categories": cats,
        "authors": authors,
        "affiliations": affiliations,
        "pages_count": pages,
        "figures_count": figs or None,
    }
