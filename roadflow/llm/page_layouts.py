"""Labelled web pages for training the main-text model: common page designs, filled with invented words.

Each page mixes the ways in which sites build headers, menus, notices, adverts,
sidebars, forms, comments and articles, with telling names or without, so that the
model learns what the parts of a page have in common. ``data-text`` says what is main text.
"""

from __future__ import annotations

import random

# Names that sites give to the parts of a page, and phrases that often stand there.
NAMES = {
    "header": "header site-header masthead page-header top topbar branding banner-top logo",
    "menu": "nav menu navbar main-menu navigation breadcrumb breadcrumbs tabs links toc-menu skip-links",
    "notice": "notice cookie-notice cookies consent gdpr alert banner message warning disclaimer popup modal overlay paywall",
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion banner-ad adsbygoogle commercial teaser",
    "sidebar": "sidebar aside side widget widgets related related-posts recommended popular trending rail secondary more-stories",
    "form": "form search search-form newsletter subscribe signup login contact poll",
    "share": "share social share-buttons tags meta-links author-box pagination pager rating toolbar",
    "comments": "comments comment comment-list responses reviews discussion replies respond disqus guestbook feedback",
    "footer": "footer site-footer bottom copyright legal imprint colophon page-bottom",
    "main": "content main article post entry post-content entry-content article-body story body-text text hentry page-content",
}
PHRASES = {
    "header": ["Welcome to our site", "Daily News", "The Online Magazine"],
    "menu": ["Home", "About us", "Contact", "News", "Sport", "Archive", "Login", "Shop", "Help"],
    "notice": ["We use cookies to improve this site. Accept all", "This site uses cookies", "Please enable JavaScript",
               "Subscribe to read on", "Read our privacy policy"],
    "advert": ["Advertisement", "Sponsored", "Buy now and save", "Limited offer"],
    "sidebar": ["Related articles", "Most read", "Popular posts", "You may also like", "Recent posts"],
    "form": ["Search", "Your email", "Subscribe to our newsletter", "Send", "Sign up"],
    "share": ["Share this", "Tweet", "Print", "Tags", "Next page", "Previous"],
    "comments": ["Comments", "3 comments", "Leave a comment", "Reply", "says:", "Reader comments", "posted on"],
    "footer": ["© 2020 All rights reserved", "Terms of use", "Privacy policy", "Imprint", "Copyright"],
}
TAGS = {"header": ["header", "div"], "menu": ["nav", "nav", "div", "ul"], "notice": ["div", "section", "p"],
        "advert": ["div", "div", "aside", "section"], "sidebar": ["aside", "div", "section"], "form": ["form", "div"],
        "share": ["div", "ul", "section"], "comments": ["section", "div", "ol"], "footer": ["footer", "footer", "div"]}
SYLLABLES = "an be chi den er fou gen ha ing jo ka lé mo nu or pre qui ra st ti über vo wi xe ya zo ção ñe ми ка ло".split()

# Frequent words of four languages. Texts of every kind hold them, and now and then a word of the phrases above.
COMMON = ("the and of to in a is that for it with as was on be at by this from or are you we our all not have but they "
          "der die das und in zu den mit von ist nicht ein eine für auf le la les de des et en un une que est pour dans "
          "el los del y por con no una su para al como más").split()
PHRASE_WORDS = sorted({w for phrases in PHRASES.values() for p in phrases for w in p.split()})


class _Page:
    def __init__(self, rng: random.Random):
        self.rng = rng
        # Some sites name their parts, some use telling elements, few do neither.
        self.named, self.semantic = rng.random() < 0.8, rng.random() < 0.7

    def words(self, low: int, high: int) -> str:
        n = int(low * (high / low) ** self.rng.random())
        text = " ".join(self.word() for _ in range(n))
        return text.capitalize() + self.rng.choice([".", ".", ".", "", "!", " &amp; co.", "?"])

    def word(self) -> str:
        kind = self.rng.random()
        if kind < 0.4:
            return self.rng.choice(COMMON)
        return self.rng.choice(PHRASE_WORDS) if kind < 0.45 else "".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4)))

    def opened(self, part: str, tag: str, extra: str = "") -> str:
        name = ""
        if self.named or tag == "div" and not self.semantic:
            name = self.rng.choice(NAMES[part].split())
            name = f' {self.rng.choice(["class", "class", "id"])}="{name}"'
        return f"<{tag}{name}{extra}>"

    def items(self, part: str) -> str:
        rows = []
        for _ in range(self.rng.randint(2, 9)):
            text = self.rng.choice([self.rng.choice(PHRASES[part]), self.words(1, 6)])
            rows.append(f'<li><a href="/x">{text}</a></li>')
        return f"<ul>{''.join(rows)}</ul>"

    def other(self, part: str) -> str:
        """A part that is no main text."""
        rng, tag = self.rng, self.rng.choice(TAGS[part] if self.semantic else ["div"])
        phrase = rng.choice(PHRASES[part]) if rng.random() < 0.7 else ""
        if part in ("menu", "share", "sidebar"):
            body = self.items(part) if tag != "ul" else self.items(part)[4:-5]
            body = (f"<h3>{phrase}</h3>" if phrase and tag != "ul" else "") + body
            if part == "sidebar" and rng.random() < 0.5:
                body += f"<p>{self.words(4, 40)}</p>"
        elif part == "comments":
            body = f"<h2>{phrase}</h2>" if phrase else ""
            inner = "li" if tag == "ol" else rng.choice(["div", "article", "p"])
            for _ in range(rng.randint(1, 7)):
                text = self.words(3, 80)
                text = text if inner == "p" else f"<b>{self.words(1, 2)}</b><p>{text}</p>"
                body += self.opened("comments", inner) + f"{text}</{inner}>"
        elif part == "form":
            body = f"<label>{phrase}</label><input type=text><button>{rng.choice(PHRASES['form'])}</button>"
        elif part in ("advert", "notice", "footer", "header"):
            text = rng.choice([phrase, self.words(2, 30), f"{phrase} {self.words(2, 12)}"])
            body = rng.choice([text, f"<p>{text}</p>", f'<a href="/y">{text}</a>', f"<div>{text}</div>"])
            if part == "header":
                body = f"<h1>{text}</h1>" if rng.random() < 0.3 else body
            if part in ("footer", "header") and rng.random() < 0.4:
                body += self.items("menu")
        extra = ' data-text="other"'
        return self.opened(part, tag, extra) + body + f"</{tag}>"

    def article(self) -> str:
        rng = self.rng
        blocks = [f"<h1>{self.words(1, 14)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 1, 2, 4, 8, 16])):
            text = self.words(1, rng.choice([6, 60, 200]))
            blocks.append(rng.choice([f"<p>{text}</p>"] * 8 + [
                f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{self.words(1, 8)}</h2><p>{text}</p>", f"<blockquote>{text}</blockquote>",
                f"<ul><li>{text}</li><li>{self.words(1, 12)}</li></ul>", f"<div>{text}</div>", f"<pre>{text}</pre>",
                f'<p>{text} <a href="/z">{self.words(1, 4)}</a> {self.words(1, 20)}</p>',
                f"<table><tr><td>{self.words(1, 5)}</td><td>{self.words(1, 9)}</td></tr></table>",
                f"<figure><img src=a.png><figcaption>{self.words(2, 12)}</figcaption></figure>"]))
        for part in ("advert", "share", "sidebar", "form", "notice"):
            if rng.random() < 0.12:
                blocks.insert(rng.randint(min(1, len(blocks)), len(blocks)), self.other(part))
        if rng.random() < 0.25:
            blocks.append(self.other("comments"))
        tag = rng.choice(["article", "article", "main", "div", "section"]) if self.semantic else "div"
        return self.opened("main", tag, ' data-text="main"') + "".join(blocks) + f"</{tag}>"

    def html(self) -> str:
        rng = self.rng
        before = [p for p, share in (("header", 0.6), ("menu", 0.9), ("notice", 0.35), ("advert", 0.5), ("form", 0.25),
                                     ("sidebar", 0.2)) if rng.random() < share]
        after = [p for p, share in (("share", 0.3), ("comments", 0.35), ("sidebar", 0.5), ("advert", 0.3), ("form", 0.2),
                                    ("notice", 0.2), ("footer", 0.9)) if rng.random() < share]
        if rng.random() < 0.3:
            rng.shuffle(before)
        body = [self.other(p) for p in before] + [self.article()] + [self.other(p) for p in after]
        wrap = rng.choice(["", "", "wrapper", "container", "page", "content"])
        if wrap:
            low = rng.randint(0, len(before))
            body = [*body[:low], f'<div id="{wrap}">', *body[low:], "</div>"]
        return (f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{''.join(body)}"
                f"{rng.choice(['</body></html>', '</body></html>', ''])}")


def labelled_pages(count: int = 500, seed: int = 1) -> list[str]:
    """``count`` pages, the same for the same seed."""
    rng = random.Random(seed)
    return [_Page(rng).html() for _ in range(count)]
