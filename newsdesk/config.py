"""Site settings shared by every job.

The defaults describe the publisher the tables come from: one domain, a home
host, a brand section used on the home page, and the filters that keep test
and internal traffic out of the facts. Everything is a plain frozen dataclass
so a job can be re-aimed at another site by passing a different instance.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Raise this when a rule in the code changes what a stored table holds: tables
# made under older rules are then no longer used.
RULES_VERSION = 3

PLATFORM_WEB = "Web"
PLATFORM_MAIN_APP = "Main_App"
PLATFORM_SPORT_APP = "Sport_App"


@dataclass(frozen=True)
class SiteConfig:
    # Production hosts end with this domain.
    domain: str = "example.com"
    # The host and section name of the front page.
    home_host: str = "www.example.com"
    home_vertical: str = "portal"
    # Hosts matching this pattern are internal (demo and development sites).
    internal_host_pattern: str = "demo|dev"
    # Page URLs containing any of these substrings are not counted as web views.
    excluded_url_pattern: str = "mail|Mail|friends|mobile=1|hamal"
    # The first fact version also drops push-notification landings.
    excluded_url_pattern_v1: str = "mail|Mail|friends|mobile=1|hamal|push=true"
    # Sections left out of the content mart (NULL sections stay).
    excluded_verticals: tuple[str, ...] = ("fun",)
    # Brand bylines that get a section of their own in the content mart.
    author_vertical_overrides: tuple[tuple[str, str], ...] = (("featured", "featured"),)
    # Event datasets: the main property holds the site, main app and video;
    # the sport property holds the sport app.
    main_property: str = "main"
    sport_property: str = "sport"
    # A daily run recomputes as_of and the lookback_days before it.
    lookback_days: int = 5
    # Months of history the facts keep, counted back from the run date's month.
    retention_months: int = 14
    retention_months_v1: int = 3
    # HyperLogLog precision: 2**15 registers, about 0.6% standard error.
    sketch_lg_k: int = 15

    @property
    def home_urls(self) -> tuple[str, str]:
        return (f"https://{self.home_host}/", f"https://{self.home_host}")

    def with_(self, **changes) -> "SiteConfig":
        return replace(self, **changes)


DEFAULT = SiteConfig()


@dataclass(frozen=True)
class FactVersion:
    """Rule set of one content-fact version."""

    name: str
    url_pattern_attr: str
    retention_attr: str
    with_context: bool  # device, host and traffic columns
    app_rules: str  # "v2" or "v1"
    dims: tuple[str, ...] = field(default=())

    def url_pattern(self, cfg: SiteConfig) -> str:
        return getattr(cfg, self.url_pattern_attr)

    def retention_months(self, cfg: SiteConfig) -> int:
        return getattr(cfg, self.retention_attr)


CONTENT_DIMS_V2 = (
    "platform", "page_type", "event_date", "item_id", "vertical_name", "item_title",
    "item_author_provider", "CategoryName", "created_by_username", "tohash",
    "item_publication_date", "device_category", "device_os", "hostname",
    "traffic_source", "traffic_medium",
)
CONTENT_DIMS_V1 = CONTENT_DIMS_V2[:11]

V2 = FactVersion("v2", "excluded_url_pattern", "retention_months", True, "v2", CONTENT_DIMS_V2)
V1 = FactVersion("v1", "excluded_url_pattern_v1", "retention_months_v1", False, "v1", CONTENT_DIMS_V1)

VIDEO_DIMS = (
    "event_date", "item_id", "item_title", "item_author_provider", "vertical_name",
    "CategoryName", "tohash", "hostname", "device_category", "UserPlay", "TotalAds",
    "VideoProviderID", "AdsProvider", "is_complete",
)
