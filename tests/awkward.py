"""Small, randomly generated source tables with deliberately corrupted values.

Keys have low cardinality to force collisions, and every column that can hold null or malformed
values includes some.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from footwatch.operators.freshness.status import COMPONENT_PROBES, READINESS_PROBES
from tests import rows

_MAX_BIGINT = 2**63 - 1
_MALFORMED_DAYS = [
    None,
    "",
    "2024-8-5",
    "2024-08-32",
    "2023-02-29",
    "0000-01-01",
    " 2024-08-05",
    "2024-08-05\n",
    "2024-08-05 00:00:00",
    "２０２４-08-05",
    "zzzz",
]
_MALFORMED_HOURS = [
    *_MALFORMED_DAYS,
    "2024-08-05",
    "2024-08-05 24",
    "2024-08-05 9",
    "2024-08-05T09",
    "2024-08-05 09\n",
    "2024-02-30 09",
]


class EdgeCaseTables:
    """Generates the twelve source tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        extreme_publishers = [
            {"publisher_id": publisher_id, "is_data_partner": 2}
            for publisher_id in (-3, _MAX_BIGINT)
        ]
        return {
            "visits": self._repeated(self._visits()),
            "offline_visits": self._repeated(
                [self._feed(rows.offline) for _ in range(900)]
            ),
            "online_visits": self._repeated(
                [self._feed(rows.online) for _ in range(900)]
            ),
            "final_visits": [
                *map(rows.final, (3, 3, 16)),
                *({"visit_date": day} for day in _MALFORMED_DAYS),
            ],
            "ad_delivery": self._repeated([self._delivery() for _ in range(400)]),
            "status_log": self._log(),
            "publisher_dim": rows.PUBLISHERS + extreme_publishers,
            "campaign_dim": self._repeated([self._campaign() for _ in range(16)]),
            "account_rollout": self._repeated(self._rollout()),
            "adgroup_dim": [
                *map(rows.adgroup, (1, 2, 4, 6)),
                rows.adgroup(3, adgroup_type=None),
            ],
            "adgroup_budget": [self._budget() for _ in range(7)],
            "adgroup_targeting": [self._targeting() for _ in range(10)],
        }

    def _any(self, *values):
        return self._random.choice(values)

    def _day(self) -> int:
        return self._random.randint(1, 20)

    def _dirty(self, row: dict, chance: float = 0.04, **edge_values: list) -> dict:
        for column, values in edge_values.items():
            if self._random.random() < chance:
                row[column] = self._any(*values)
        if "loaded_at" in row and self._random.random() < 0.2:
            row["loaded_at"] += timedelta(
                hours=self._any(-900, -30, 71, 71.001, 100, 400)
            )
        return row

    def _repeated(self, table: list[dict]) -> list[dict]:
        return table + self._random.sample(table, len(table) // 5)

    def _visits(self) -> list[dict]:
        devices = ("a", "A", "b", "é", "\U0001f600", "￿")
        visits = []
        for _ in range(500):
            day, hour = self._any(self._day(), self._day(), 12), self._random.randrange(
                24
            )
            keys = {"uid": self._any(*devices), "poi_hash": self._any("p", "p", "q")}
            keys["country"] = self._any("us", "us", "ca")
            visits += [
                self._visit(day, hour + offset, keys)
                for offset in range(self._any(1, 1, 2, 6))
            ]
        visits += [rows.make_visit(2, hour, uid="camper") for hour in range(20, 80)]
        visits += [
            rows.make_visit(4, hour, uid="roamer", poi_hash=poi)
            for hour in (3, 8)
            for poi in "abcdefg"
        ]
        for day, device_pair in enumerate(zip(devices, devices[1:])):
            hourly_pois = list(enumerate("pqp"))
            visits += [
                rows.make_visit(-day, hour, uid=uid, poi_hash=poi)
                for uid in device_pair
                for hour, poi in hourly_pois
            ]
        return visits

    def _visit(self, day: int, hour: int, keys: dict) -> dict:
        publishers = self._random.choices(
            [1, 1, 2, 7, 9, -3, _MAX_BIGINT, 404, None], k=self._any(1, 2, 3)
        )
        return self._dirty(
            rows.make_visit(day, hour, pub_id=publishers, **keys),
            uid=[None, ""],
            poi_hash=[None, ""],
            pub_id=[None, [], [None], [1, 7] * 15],
            hour_local=_MALFORMED_HOURS,
            country=[None, "", "US", "ca ", "us\n", "mx"],
            is_employee=[None, 1, -1],
            is_open=[None, 0, -1],
            proximity_mode=[None, "NA", "na", ""],
        )

    def _feed(self, row_factory) -> dict:
        keys = {
            "campaign_id": self._any(1, 2, 3, _MAX_BIGINT),
            "adgroup_id": self._any(1, 2, 3, 5),
            "publisher_id": self._any("1", "7", "9", "-3"),
        }
        return self._dirty(
            row_factory(self._day(), self._any(1, 1, 1, 2, 2, 3, 4, 5, 5, 60), **keys),
            visit_date=[*_MALFORMED_DAYS, "1969-12-31", "2024-02-29"],
            campaign_id=[None, -1, 4, 5],
            adgroup_id=[None, 404],
            publisher_id=[None, "", "007", " 7", "7.0", "7\n", "0", "unknown"],
            exposure_type=[None, "IMPRESSION", "AD_IMPRESSION", "impression"],
            lag_bucket_id=[None, "-1", "7", "8", "07"],
            visit=[None, 0, -7, 900],
        )

    def _delivery(self) -> dict:
        keys = {
            "campaign_id": self._any(1, 2, 3, _MAX_BIGINT),
            "adgroup_id": self._any(1, 2, 3, 4),
        }
        return self._dirty(
            rows.delivery(self._any(self._day(), -self._day()), **keys),
            delivery_date=[None, date(2023, 12, 31), date(2024, 3, 10)],
            campaign_id=[None, 404, 6],
            adgroup_id=[None, 404, 6],
            ad_impression=[None, 0, -5],
        )

    def _log(self) -> list[dict]:
        probes = [*COMPONENT_PROBES.values(), *READINESS_PROBES.values()]
        jobs = sorted(
            {(probe.log_source, key) for probe in probes for key in probe.log_keys}
        )
        log = []
        for source, key in jobs:
            # Day -143 is 10 March, when daylight saving time starts in the session time zone.
            for day in (-143, 1, 2, 9, 10, 14, self._any(15, 40)):
                all_hours = list(range(24))
                hours = self._any(
                    all_hours,
                    all_hours,
                    all_hours,
                    all_hours[1:],
                    [*all_hours, 3],
                    [*all_hours[1:], 24],
                    [*all_hours, 24, 24],
                )
                for hour in (
                    [None] if key in ("offline", "online", "delivery") else hours
                ):
                    log.append(
                        self._marker(
                            rows.make_marker(key, day, hour, log_source=source)
                        )
                    )
        return log

    def _marker(self, marker: dict) -> dict:
        return self._dirty(
            marker,
            chance=0.003,
            log_source=["primary", "secondary"],
            log_key=[None, "", "VISITS_US"],
            log_year=[None, 0, 10000, 2**31 - 1],
            log_month=[None, 0, 13],
            log_day=[None, 0, 32, -(2**31)],
            log_hour=[None, -1, 24, 35, 2**31 - 1],
            written_at=[
                None,
                rows.aug_datetime(1, 23.9999),
                rows.aug_datetime(25),
                rows.aug_datetime(45),
            ],
        )

    def _campaign(self) -> dict:
        return self._dirty(
            rows.campaign(
                self._any(1, 2, 3, 4, 5, 6, 7, _MAX_BIGINT),
                account_id=self._any(1, 2, 3, 4, 5, 6),
                tenant_id=self._any(1, 2),
                business_line=self._any(0, 1, 1, 2, None),
                business_type=self._any(*range(1, 8), None),
                start_date=self._any(
                    date(2024, 6, 30), date(2024, 7, 1), rows.aug(9), None
                ),
            ),
            chance=0.15,
            account_id=[None],
            account_name=[None, "Account", "account ", "café", "café"],
            tenant_id=[None],
        )

    def _rollout(self) -> list[dict]:
        days = (None, rows.aug(-20), rows.aug(1), rows.aug(10), rows.aug(60))
        account_ids = (1, 1, 2, 3, 404, None)
        return [
            rows.make_rollout(account_id, self._any(*days), self._any(None, "a\n'b'"))
            for account_id in account_ids
        ]

    def _budget(self) -> dict:
        budget = self._any(
            None, Decimal("10.50"), Decimal("10.50"), Decimal("999999999.99")
        )
        return {"adgroup_id": self._any(1, 2, 3, None), "total_budget": budget}

    def _targeting(self) -> dict:
        constraints = self._any(
            "app", "web,app", "desktop", "ott", "ctv,ott", "App", "", None
        )
        return rows.make_targeting(
            constraints, self._any(1, 2, 4, None), self._any(6, 6, 6, 5, None)
        )
