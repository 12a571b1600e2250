"""Page-type rules for web page views and app screen views.

Every rule set is an ordered ``CASE``: the first true condition wins, and a
condition that compares with NULL is unknown and falls through, exactly as in
SQL. That is why the app rules below must not be "simplified" into an
``otherwise``: an item with a NULL type and a NULL class is ``other``.

Web classification is split in two halves. Home page, section front and
newsflash depend only on the event, so they are decided per event before
aggregation. The sponsored rule needs the item dictionary's campaign tag, so
it (and the item rule after it) is decided after the aggregated rows meet the
dictionary. ``web_page_type`` composes the halves for per-event use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, PLATFORM_WEB, SiteConfig

HOMEPAGE = "homepage"
SECTION_PAGE = "section_page"
NEWSFLASH = "newsflash"
SPONSORED = "sponsored_content"
ITEM = "item"
PUSH = "push"
OTHER = "other"
PAGE_TYPES = (HOMEPAGE, SECTION_PAGE, NEWSFLASH, SPONSORED, ITEM, OTHER)

# URL shapes. ``\z`` is the true end of the text; ``$`` would also match
# before a final line break.
SECTION_FRONT_URL = r"^https?://[^/]+/\z"
NEWSFLASH_URL = r"/break/[0-9]+(\z|\?)"
ITEM_URL = r"/item/[0-9]+(\z|\?)"


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def tagged(tohash: str | Column = "tohash") -> Column:
    """A campaign tag that is neither NULL nor empty."""
    t = _c(tohash)
    return t.isNotNull() & (t != "")


def web_event_type(cfg: SiteConfig = DEFAULT) -> Column:
    """The part of the web rules decided by the event alone; NULL when undecided.

    Reads ``item_id``, ``hostname``, ``page_location``, ``vertical_name`` and
    ``CategoryName``.
    """
    item, host, url = F.col("item_id"), F.col("hostname"), F.col("page_location")
    vertical, category = F.col("vertical_name"), F.col("CategoryName")
    home = (item.isNull() & (host == cfg.home_host) & url.isin(*cfg.home_urls)
            & (vertical == cfg.home_vertical))
    front = (item.isNull() & (vertical.isNotNull() | category.isNotNull())
             & ~host.startswith("www.") & url.rlike(SECTION_FRONT_URL))
    return (F.when(home, F.lit(HOMEPAGE))
            .when(front, F.lit(SECTION_PAGE))
            .when(url.rlike(NEWSFLASH_URL), F.lit(NEWSFLASH)))


def web_item_url(url: str | Column = "page_location") -> Column:
    """Whether the URL is an item page (FALSE for a NULL URL)."""
    return F.coalesce(_c(url).rlike(ITEM_URL), F.lit(False))


def finish_web_type(event_type: str | Column, item_url: str | Column, dictionary_tohash: str | Column) -> Column:
    """Complete the web rules with the item dictionary's campaign tag."""
    return F.coalesce(
        _c(event_type),
        F.when(tagged(dictionary_tohash), F.lit(SPONSORED)),
        F.when(_c(item_url), F.lit(ITEM)),
        F.lit(OTHER),
    )


def web_page_type(dictionary_tohash: str | Column, cfg: SiteConfig = DEFAULT) -> Column:
    """Page type of one web page view."""
    return finish_web_type(web_event_type(cfg), web_item_url(), dictionary_tohash)


def _app_columns():
    return (F.col("item_id"), F.col("vertical_name"), F.col("firebase_screen_class"), F.col("item_type"))


def main_app_type_v2() -> Column:
    item, vertical, cls, kind = _app_columns()
    return (F.when(tagged("tohash"), F.lit(SPONSORED))
            .when(item.isNull() & vertical.isNull() & (cls == "homepage"), F.lit(HOMEPAGE))
            .when(item.isNull() & (vertical == "homepage") & (cls == "MainActivity"), F.lit(HOMEPAGE))
            .when(item.isNull() & vertical.isNotNull() & cls.isin("category", "MainActivity"), F.lit(SECTION_PAGE))
            .when(item.isNotNull() & ((kind == "newsflash") | (cls == "newsflash")), F.lit(NEWSFLASH))
            .when(item.isNotNull() & ((kind != "newsflash") | (cls != "newsflash")), F.lit(ITEM))
            .otherwise(F.lit(OTHER)))


def sport_app_type_v2() -> Column:
    """The sport app's home screen counts as a section front."""
    item, vertical, cls, kind = _app_columns()
    return (F.when(tagged("tohash"), F.lit(SPONSORED))
            .when(item.isNull() & vertical.isNull() & (cls == "homepage"), F.lit(SECTION_PAGE))
            .when(item.isNotNull() & ((kind == "newsflash") | (cls == "newsflash")), F.lit(NEWSFLASH))
            .when(item.isNotNull() & ((kind != "newsflash") | (cls != "newsflash")), F.lit(ITEM))
            .otherwise(F.lit(OTHER)))


def main_app_type_v1() -> Column:
    """First version: a push type and no sponsored type."""
    item, vertical, cls, kind = _app_columns()
    return (F.when(F.col("push") == "true", F.lit(PUSH))
            .when(item.isNull() & vertical.isNull() & (cls == "homepage"), F.lit(HOMEPAGE))
            .when(item.isNull() & (vertical == "homepage") & (cls == "MainActivity"), F.lit(HOMEPAGE))
            .when(item.isNull() & vertical.isNotNull() & cls.isin("category", "MainActivity"), F.lit(SECTION_PAGE))
            .when(item.isNotNull() & ((kind == "newsflash") | (cls == "newsflash")), F.lit(NEWSFLASH))
            .when(item.isNotNull() & ((kind != "newsflash") | (cls == "item")), F.lit(ITEM))
            .otherwise(F.lit(OTHER)))


def sport_app_type_v1() -> Column:
    item, vertical, cls, kind = _app_columns()
    return (F.when((F.col("push") == "true") | (cls == "push"), F.lit(PUSH))
            .when(item.isNull() & vertical.isNull() & (cls == "homepage"), F.lit(HOMEPAGE))
            .when(item.isNotNull() & ((kind == "newsflash") | (cls == "newsflash")), F.lit(NEWSFLASH))
            .when(item.isNotNull() & ((kind != "newsflash") | (cls == "item")), F.lit(ITEM))
            .otherwise(F.lit(OTHER)))


def app_type(platform: str | Column, version: str) -> Column:
    """Page type of an app screen view for the given rule version."""
    p = _c(platform)
    main, sport = (main_app_type_v2(), sport_app_type_v2()) if version == "v2" else (main_app_type_v1(), sport_app_type_v1())
    return F.when(p == "Main_App", main).when(p == "Sport_App", sport)


def event_page_type(cfg: SiteConfig = DEFAULT) -> Column:
    """Page type of one content view of any platform, by the event alone: the web campaign rule reads its own tag."""
    platform = F.col("platform")
    return F.when(platform == PLATFORM_WEB, web_page_type("tohash", cfg)).otherwise(app_type(platform, "v2"))
