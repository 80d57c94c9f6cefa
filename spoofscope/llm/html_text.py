"""Main text of web pages from flat text blocks.

Block tags cut a page into a flat list of text blocks. Each is described by its
word count and link density, those of its neighbours, and what encloses it, and
a decision tree trained on a small labelled table tells article text from the
rest. The tree becomes a column expression, so pages are parsed once and their
blocks never leave their row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "aside")

#: Tags that flow within a line of text; any other tag starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template textarea select option button head title svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav header footer aside form menu dialog".split())
#: Words in class, id or role that mark a region beside the article.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|header|footer|cookies?|consent|notice|popup|modal|comments?|replies|disqus|related|share|social|"
    r"newsletter|subscribe|login|search|widget|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that tell how a page is laid out, such as has-sidebar or comments-open; they say nothing about the element.
LAYOUT_FLAG = re.compile(
    r"(?:^|[_-])(?:has|with|without|no|hide|show)[_-]|[_-](?:open|opened|closed|enabled|disabled)$", re.IGNORECASE
)

#: Tags that end an open paragraph.
BLOCK = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Elements that hide the open ones around them from the tags inside.
SCOPE = frozenset("button caption html object table td template th".split())
ITEM_SCOPE = (BLOCK | SCOPE) - {"address", "div", "p"}
#: Elements whose end tag may be left out: the next of these tags ends them, unless one of the others lies between.
ENDED_BY = {
    "li": ({"li"}, ITEM_SCOPE),
    "dd": ({"dd", "dt"}, ITEM_SCOPE),
    "dt": ({"dd", "dt"}, ITEM_SCOPE),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

#: Labelled blocks: the features in order, then 1 for article text. Made up after typical page layouts.
LABELLED_BLOCKS = (
    # Headlines and paragraphs of an article element, at its ends and inside, with and without links.
    (4, 0.0, 0, 0.0, 5, 0.0, 1, 0, 1),
    (1, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (9, 0.0, 2, 1.0, 60, 0.0, 1, 0, 1),
    (60, 0.0, 9, 0.0, 45, 0.0, 1, 0, 1),
    (35, 0.1, 60, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 35, 0.1, 50, 0.0, 1, 0, 1),
    (1, 0.0, 90, 0.0, 12, 0.2, 1, 0, 1),
    (5, 0.0, 5, 0.0, 5, 0.0, 1, 0, 1),
    (3, 0.0, 3, 1.0, 3, 1.0, 1, 0, 1),
    (6, 1.0, 40, 0.0, 30, 0.0, 1, 0, 1),
    (12, 0.5, 25, 0.0, 9, 1.0, 1, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 1),
    (7, 0.0, 14, 0.0, 8, 0.1, 1, 0, 1),
    (300, 0.0, 1, 0.0, 6, 0.2, 1, 0, 1),
    # Regions beside the text that lie inside an article element: share bars, comments, adverts.
    (4, 1.0, 70, 0.0, 3, 1.0, 1, 1, 0),
    (30, 0.0, 50, 0.0, 25, 0.0, 1, 1, 0),
    (14, 0.0, 45, 0.1, 60, 0.0, 1, 1, 0),
    (90, 0.0, 12, 0.0, 110, 0.0, 1, 1, 0),
    # Menus, footers, notices, adverts and comments elsewhere.
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0),
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 1, 0),
    (25, 0.0, 3, 1.0, 40, 0.0, 0, 1, 0),
    (12, 0.2, 55, 0.0, 0, 0.0, 0, 1, 0),
    (45, 0.0, 2, 1.0, 8, 0.0, 0, 1, 0),
    (120, 0.0, 90, 0.0, 70, 0.0, 0, 1, 0),
    (8, 0.0, 9, 0.0, 7, 0.0, 0, 1, 0),
    (60, 0.0, 0, 0.0, 12, 0.0, 0, 1, 0),
    # Pages without an article element: running text and its headings against links and stray lines.
    (70, 0.0, 6, 0.0, 55, 0.0, 0, 0, 1),
    (40, 0.1, 70, 0.0, 30, 0.0, 0, 0, 1),
    (54, 0.0, 1, 1.0, 0, 0.0, 0, 0, 1),
    (22, 0.0, 40, 0.1, 3, 1.0, 0, 0, 1),
    (16, 0.1, 2, 1.0, 48, 0.0, 0, 0, 1),
    (5, 0.0, 60, 0.0, 52, 0.0, 0, 0, 1),
    (6, 0.0, 1, 1.0, 65, 0.0, 0, 0, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0),
    (1, 1.0, 1, 1.0, 54, 0.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0),
    (9, 0.9, 12, 0.8, 10, 0.9, 0, 0, 0),
    (20, 0.8, 3, 1.0, 15, 0.9, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (3, 0.0, 5, 0.5, 0, 0.0, 0, 0, 0),
    (6, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0),
)


class BlockParser(HTMLParser):
    """Collects the flat text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, bool, int, bool, int]] = []
        # Elements with a name of ASIDE_NAME, by number: the one around each. Number 0 stands for none.
        self.named = [0]
        # Article elements, by number: the innermost named element that is or holds each.
        self.articles = [0]
        self.text: list[str] = []
        self.linked: list[str] = []
        self.links = 0

    def parse_html_declaration(self, i: int) -> int:
        """Skip the declaration at ``i``; a marked section of unknown kind is a comment up to the next '>'."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:  # raised by the standard parser on such sections
            return self.parse_bogus_comment(i)

    def region(self) -> tuple[bool, int, bool, int]:
        """Whether the position is silent, its article's number, whether it is in an aside tag, its named element."""
        return self.open[-1][1:] if self.open else (False, 0, False, 0)

    def end_open(self, tags: set[str], scope: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``scope`` lies inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                break
            if self.open[i][0] in scope:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.text.append("\n")
        if tag in INLINE:
            return
        self.end_block()
        if tag in ENDED_BY:
            self.end_open(*ENDED_BY[tag])
        if tag in BLOCK:
            self.end_open({"p"}, BLOCK | SCOPE)
        if tag in VOID:
            return
        if tag == "body":
            self.open.clear()  # a head that was never closed ends here
        silent, article, aside, named = self.region()
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
        if names and tag != "body" and ASIDE_NAME.search(" ".join(n for n in names if not LAYOUT_FLAG.search(n))):
            self.named.append(named)
            named = len(self.named) - 1
        # A header inside an article holds its headline.
        aside = aside or tag in ASIDE and not (tag == "header" and article)
        if tag in ARTICLE:
            self.articles.append(named)
            article = len(self.articles) - 1
        self.open.append((tag, silent or tag in SILENT, article, aside, named))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.end_block()
        # An end tag closes what was left open inside its element; one without a start is ignored.
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.region()[0]:
            self.text.append(data)
            if self.links:
                self.linked.append(data)

    def end_block(self) -> None:
        """Close the current block; white space in it becomes single spaces."""
        words = "".join(self.text).split()
        if words:
            linked = len("".join(self.linked).split())
            self.blocks.append([" ".join(words), len(words), min(1.0, linked / len(words)), *self.region()[1:]])
        self.text.clear()
        self.linked.clear()
        self.links = 0

    def holders(self) -> set[int]:
        """Named elements that hold the page's article, so that their names don't mark a region beside it.

        That is so if one article in them is longer than all text outside named elements.
        """
        inside, outside = Counter(), 0
        for _, words, _, article, aside, named in self.blocks:
            if not aside and not named:
                outside += words
            elif not aside and article and named == self.articles[article]:
                inside[article] += words
        found = set()
        for article, words in inside.most_common(1):
            around = self.articles[article] if words > outside else 0
            while around:
                found.add(around)
                around = self.named[around]
        return found


def page_blocks(html: str) -> list[tuple]:
    """``(text, *FEATURES)`` of every block, in page order."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    holders = parser.holders() | {0}
    blocks = [
        (text, words, links, article > 0, aside or named not in holders)
        for text, words, links, article, aside, named in parser.blocks
    ]
    edge = [("", 0, 0.0, 0, 0)]
    return [
        (text, float(words), links, float(before[1]), before[2], float(after[1]), after[2], float(article), float(aside))
        for before, (text, words, links, article, aside), after in zip(edge + blocks, blocks, blocks[1:] + edge)
    ]


def train_block_tree(spark: SparkSession, labelled=LABELLED_BLOCKS):
    """A decision tree over ``FEATURES``, as a function from a block (struct column) to 'is article text'."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*FEATURES, "label"])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table.coalesce(1))
    model = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=1, seed=1).fit(vectors)

    def decide(node, block: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        inner = block[FEATURES[split.featureIndex()]] <= split.threshold()
        return F.when(inner, decide(node.leftChild(), block)).otherwise(decide(node.rightChild(), block))

    root = model._call_java("rootNode")
    return lambda block: decide(root, block)


def extract_text(pages: DataFrame, html_col: str = "html", labelled=LABELLED_BLOCKS) -> Column:
    """Main text of the column ``html_col``: article blocks in page order, joined by line ends.

    Character references are decoded; a null or empty page, and one without
    article text, gives an empty string.
    """
    fields = ("text", *FEATURES)

    @F.pandas_udf("array<struct<text string, " + ", ".join(f"{f} double" for f in FEATURES) + ">>")
    def text_blocks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda html: [dict(zip(fields, block)) for block in page_blocks(html)])

    is_article = train_block_tree(pages.sparkSession, labelled)
    blocks = text_blocks(F.coalesce(F.col(html_col).cast("string"), F.lit("")))
    return F.array_join(F.transform(F.filter(blocks, is_article), lambda b: b["text"]), "\n")
