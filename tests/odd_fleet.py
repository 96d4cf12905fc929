"""A small fleet dataset covering edge cases in every feed. All data, including the malformed responses, is synthetic."""

import math
import random
from datetime import datetime, timedelta

from tests.landing import LandingBuilder, timestamp_at, make_forecast_body, tick
from voltyard.sources import feeds

# In the test session's time zone, daylight saving time skips the hour that starts at this timestamp.
DST_TRANSITION = datetime(2026, 3, 29, 2)

RACKS = [
    "rack_01",
    "rack_11",
    "RACK_02",
    "rack_02 ",
    "rack_1004",
    "",
    " é_b2c,\"x'\\",
    "two\nlines_1",
]
MODULES = ["battery_module_03", "battery_module_10", "battery_module_3", "bat_x"]

VALID_BODY = make_forecast_body([10.0, 11.0])
INVALID_BODIES = {
    "bad_json": [
        *(
            None,
            "",
            "<html>down</html>",
            VALID_BODY[:-1],
            VALID_BODY + " x",
            VALID_BODY * 2,
            VALID_BODY + "]",
            f"[{VALID_BODY}]",
            "null",
            "7",
            '""',
        ),
        *(
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY.replace('"', "'"),
            VALID_BODY.replace("10.0,", "10.0,,"),
            VALID_BODY.replace("7200", "tru"),
        ),
    ],
    "empty_section": [
        "{}",
        '{"hourly": {}}',
        '{"hourly": [1]}',
        '{"hourly": null}',
        VALID_BODY.replace("hourly", "Hourly"),
    ],
    "missing_array": [
        '{"hourly": {"other": 1}}',
        VALID_BODY.replace("cloudcover", "CloudCover"),
        make_forecast_body([1.0], cloudcover="[1]"),
        make_forecast_body([1.0], time=None),
    ],
    "unequal_lengths": [
        make_forecast_body([1.0, 2.0], cloudcover=[1]),
        make_forecast_body(["x"], time=[]),
    ],
    "no_rows": [make_forecast_body([])],
    "bad_time": [
        make_forecast_body(["x"], time=[entry])
        for entry in (
            None,
            5,
            "2026-02-30T00:00",
            "2026-06-01T24:00",
            "2026-06-01 05:00",
            "2026-06-01T05:00\n",
        )
    ],
    "bad_number": [
        make_forecast_body([1.0, entry]) for entry in ("12", "NaN", "", True, [1], {})
    ]
    + [make_forecast_body(["1"])],
}


def write_edge_case_fleet(landing: LandingBuilder, seed: int = 7) -> None:
    fleet = _EdgeCaseFleet(random.Random(seed))
    for feed, rows in [
        (feeds.BATTERY, fleet.delivered(fleet.battery())),
        (feeds.INVERTER, fleet.delivered(fleet.inverter())),
        (feeds.ENVIRONMENT, fleet.delivered(fleet.environment())),
        (feeds.SCANS, fleet.repeated(fleet.scans())),
        (feeds.PRICES, fleet.repeated(fleet.prices())),
        (feeds.FORECASTS, fleet.repeated(fleet.forecasts())),
        (feeds.PAYLOADS, fleet.repeated(fleet.payloads())),
        (feeds.REQUESTS, list(fleet.requests())),
        (feeds.INSPECTIONS, list(fleet.inspections())),
        (feeds.INSTALLATIONS, list(fleet.installations())),
        (feeds.MODULE_LOG, fleet.filed(fleet.module_log())),
        (feeds.SITE_LOG, fleet.filed(fleet.site_log())),
    ]:
        for part in range(3):
            landing.add(feed, rows[part::3])


class _EdgeCaseFleet:
    def __init__(self, rng: random.Random):
        self.dice = rng

    def spoilt(self, value, *edge_values, rate=0.1):
        return (
            self.dice.choice([None, math.nan, *edge_values])
            if self.dice.random() < rate
            else value
        )

    def repeated(self, rows):
        rows = list(rows)
        rows += self.dice.choices(rows, k=len(rows) // 10)
        self.dice.shuffle(rows)
        return rows

    def delivered(self, samples):
        """Add reading IDs and arrival times, and inject duplicate keys that carry another row's measurements."""
        rows = list(samples)
        for row in self.dice.choices(rows, k=len(rows) // 10):
            key = {
                name: row[name]
                for name in ("site_id", "ts", "rack_id", "battery_module_id")
                if name in row
            }
            rows.append(row if row["site_id"] == 2 else self.dice.choice(rows) | key)
        delays = [
            timedelta(seconds=seconds)
            for seconds in (0, 0.000001, 30.5, 1800, 3600, 3601, 200_000)
        ]
        return self.repeated(
            row
            | {
                "reading_id": reading_id,
                "received_at": (row["ts"] or timestamp_at(days=9))
                + self.dice.choice(delays),
            }
            for reading_id, row in enumerate(rows)
        )

    def times(self, jitter_seconds):
        """Return jittered timestamps with random gaps around two midnights, a DST change and a clock reset, plus a null."""
        timestamps = [
            tick(index)
            for index in (
                *range(-24, 30),
                *range(70, 80),
                *range(125, 150),
                *range(1150, 1155),
            )
        ]
        for start in (DST_TRANSITION, datetime(2000, 1, 1)):
            timestamps += [start + timedelta(minutes=10 * n) for n in range(-2, 8)]
        sampled_timestamps = [ts for ts in timestamps if self.dice.random() > 0.04]
        return [
            ts + timedelta(seconds=self.dice.choice(jitter_seconds))
            for ts in sampled_timestamps
        ] + [None]

    def battery(self):
        modules = [
            (1, rack, module)
            for rack in [*RACKS[:3], None]
            for module in [*MODULES, None]
        ]
        modules += [
            (3, rack, module) for rack in RACKS[3:] for module in (MODULES[0], rack)
        ]
        modules += [(4, RACKS[0], MODULES[0])]
        for module_index, (site, rack, module) in enumerate(modules):
            for step, ts in enumerate(
                self.times([0, 0, 0, -5, -5, 5, 2, -300, 299.999999, 0.25] * 3 + [300])
            ):
                if module_index % 5 == 1 and ts and ts.date() == timestamp_at().date():
                    continue
                current = self.dice.uniform(-30, 70)
                temperature = self.dice.uniform(22, 27.5) + 40 * (
                    module_index == 0 and step % 9 < 5
                )
                voltage = 3.6 - 0.012 * current + self.dice.gauss(0, 0.01)
                yield {
                    "site_id": site,
                    "ts": ts,
                    "rack_id": rack,
                    "battery_module_id": module,
                    "module_voltage_v": self.spoilt(voltage, 0.0, 2.5, 4.2, 5.0),
                    "rack_total_current_a": self.spoilt(current, 5.0, -5.0, 0.0),
                    "module_temperature_c": self.spoilt(
                        round(temperature * 2) / 2, -40.0, 125.0, 32.0, rate=0.05
                    ),
                    "soc_percent": self.spoilt(
                        round(95 - step % 40 * 2.1, 2),
                        0.0,
                        100.0,
                        -3.0,
                        104.0,
                        20.0,
                        47.25,
                    ),
                }
        for ts in self.times([0]):
            yield {
                "site_id": 2,
                "ts": ts,
                **dict(zip(feeds.BATTERY_MEASURES, (3.3, 20.1, 25.1, 50.1))),
            }

    def inverter(self):
        for site in (1, 2, 3, 5):
            power = 0.3
            for ts in self.times([0] * 12 + [3, 300, 0.5]):
                power = math.copysign(
                    self.dice.uniform(0.1, 9),
                    power if self.dice.random() < 0.9 else -power,
                )
                yield {
                    "site_id": site,
                    "ts": ts,
                    "inverter_efficiency_percent": self.spoilt(
                        self.dice.uniform(96, 99), 95.0, 99.5, 80.0, 101.0
                    ),
                    "active_power_output_mw": (
                        0.1 if site == 2 else self.spoilt(power, 0.0, -0.0, rate=0.05)
                    ),
                    "reactive_power_mvar": self.spoilt(0.01),
                }

    def environment(self):
        for site in (1, 2, 3, 6):
            grid_status = 0
            for ts in self.times([0] * 12 + [3, 300, 590]):
                grid_status = (
                    grid_status
                    if self.dice.random() < 0.75
                    else self.dice.choice([0, 0, 1, 1, 2, None])
                )
                ambient_temps = [
                    self.spoilt(self.dice.uniform(-12, 30), -5.0, 30.25, rate=0.2)
                    for _ in feeds.AMBIENT_SENSORS
                ]
                yield {
                    "site_id": site,
                    "ts": ts,
                    **dict(zip(feeds.AMBIENT_SENSORS, ambient_temps)),
                    "max_solar_radiation_w_m2": self.spoilt(self.dice.uniform(-2, 900)),
                    "grid_condition_ok": 0 if site == 2 else grid_status,
                }

    def scans(self):
        groups = [
            [],
            [None],
            [25.0],
            [25.1] * 7,
            [25.0] * 8 + [42.0],
            [25.0] * 9 + [42.0],
            [math.nan, 20.0, 30.0],
        ]
        for size in range(9, 50, 4):
            groups.append(
                [self.dice.gauss(25, 0.2) for _ in range(size)]
                + [27.0, 31.0, 60.0, -20.0][: size // 9]
            )
        for scan_index, temperatures in enumerate(groups):
            ts = (
                None
                if scan_index == len(groups) - 1
                else timestamp_at(hours=7 * scan_index)
            )
            for temperature in temperatures:
                battery_id = self.dice.choice([None, "bat_1", "bat_2"])
                yield {
                    "site_id": scan_index % 2,
                    "ts": ts,
                    "battery_id": battery_id,
                    "temperature": temperature,
                }

    def pulls(self, sites, horizon_hours):
        pull_times = [
            DST_TRANSITION + timedelta(minutes=15),
            timestamp_at(hours=-3),
            timestamp_at(),
            timestamp_at(seconds=59),
            timestamp_at(minutes=5),
            timestamp_at(hours=1),
        ]
        pull_times += [
            timestamp_at(hours=12, minutes=15),
            timestamp_at(hours=22, minutes=15, seconds=1),
            timestamp_at(hours=22, minutes=15, seconds=40),
        ]
        for site in sites:
            for pulled_at in self.dice.sample(pull_times, 7):
                start = datetime(pulled_at.year, pulled_at.month, pulled_at.day)
                hour_offsets = self.dice.sample(
                    range(horizon_hours),
                    self.dice.choice(
                        [1, 6, 11, horizon_hours - 2, horizon_hours, horizon_hours]
                    ),
                )
                yield {"site_id": site, "pulled_at": pulled_at}, [
                    start + timedelta(hours=hour) for hour in hour_offsets
                ]

    def prices(self):
        for pull, timestamps in self.pulls((1, 2, 3, 7, 8, 9), 24):
            price_levels = self.dice.choice(
                [
                    [40.1],
                    [0.0, 200.0],
                    [-10.0, 50.0, 300.0],
                    range(20, 90),
                    range(-20, 400),
                ]
            )
            missing_rate = self.dice.choice([0, 0.1, 0.1, 0.5, 1])
            for ts in timestamps:
                yield pull | {
                    "ts": ts,
                    "price_eur_mwh": self.spoilt(
                        float(self.dice.choice(price_levels)), rate=missing_rate
                    ),
                }

    def forecasts(self):
        ranges = dict(
            zip(feeds.WEATHER_MEASURES, [(-45, 55), (0, 110), (0, 650), (0, 150)])
        )
        for pull, timestamps in self.pulls((1, 2, 3, 8, 9, 10), 48):
            missing_rates = {
                name: self.dice.choice([0, 0.1, 0.1, 0.6, 1]) for name in ranges
            }
            for ts in timestamps:
                measures = {
                    name: self.spoilt(
                        self.dice.uniform(*ranges[name]), rate=missing_rates[name]
                    )
                    for name in ranges
                }
                yield pull | {"ts": ts} | measures

    def payloads(self):
        bodies = [
            body
            for invalid_bodies in INVALID_BODIES.values()
            for body in invalid_bodies
        ]
        bodies += [
            make_forecast_body([None, 10, None, None, 16, None], cloudcover=[None] * 6),
            make_forecast_body(
                [50, None, 50, 50.1, -40, -40.1, 1e3],
                start=DST_TRANSITION,
                extra="ünïcode",
            ),
            make_forecast_body([1.5, 2.5], time=["2026-10-25T02:00"] * 2),
            f" \n{VALID_BODY}\n",
            *(
                VALID_BODY.replace("7200", offset)
                for offset in ("-3600", '"7200"', "1.5", "null")
            ),
        ] * 5
        for payload_id, body in enumerate(bodies):
            yield {
                "payload_id": payload_id,
                "site_id": self.dice.choice([1, 1, 2, 3, 11, 12 + payload_id]),
                "pulled_at": self.dice.choice(
                    [
                        DST_TRANSITION,
                        timestamp_at(),
                        timestamp_at(seconds=20),
                        timestamp_at(hours=30),
                    ]
                ),
                "http_status": self.dice.choice([200] * 10 + [304, 400, 503, None]),
                "body": body,
            }

    def selection(self, candidates):
        return self.dice.choice(
            [None, None, [], *(self.dice.choices(candidates, k=6) for _ in range(3))]
        )

    def requests(self):
        date_keys = ["20260601"] * 6 + [
            "20260531",
            "20260602",
            "20260329",
            "20260631",
            "2026-06-01",
            "20260601 ",
            "",
            None,
        ]
        module_labels = [
            "Rack 01bat3",
            "Rack 01bat10",
            "Rack 02bat3",
            "Rack 02 bat3",
            "rack 01bat3",
            "bat3",
            "all",
            "",
            None,
        ]
        for _ in range(150):
            yield {
                "site_id": self.dice.choice([1, 1, 1, 2, 3, 3, 4, 99]),
                "date_key": self.dice.choice(date_keys),
                "racks": self.selection([*RACKS, "all", None]),
                "modules": self.selection(module_labels),
            }

    def inspections(self):
        advice = [
            None,
            "",
            "BRISK draught",
            "low risk",
            "reCHARGE\nsoon",
            "ARBITRAGE WARNING",
            "ＲＩＳＫ",
        ]
        advice.append("x" * 5000 + "RISK")
        for _ in range(60):
            yield {
                "site_id": self.dice.choice([1, 1, 2, 99]),
                "inspected_at": timestamp_at(hours=self.dice.randrange(-6, 40, 3)),
                "rack_no": self.dice.choice([1, 1, 11, 104, 0, -1, None]),
                "module_no": self.dice.choice([3, 3, 10, 7, None]),
                "faulty": self.dice.choice([0, 0, 1, None, 2]),
                "advice": self.dice.choice(advice),
            }

    def filed(self, records):
        """Add record IDs, and inject duplicate daily records that carry another record's values."""
        rows = list(records)
        for row in self.dice.choices(rows, k=len(rows) // 10):
            key = {
                name: row[name] for name in ("site_id", "ts", "unit_id") if name in row
            }
            rows.append(self.dice.choice(rows) | key)
        return self.repeated(
            row | {"record_id": record_id} for record_id, row in enumerate(rows)
        )

    def log_days(self, sample_fraction):
        return [
            day
            for day in range(-200, 0)
            if self.dice.random() < sample_fraction and not -95 < day < -55
        ]

    def installations(self):
        for unit in range(16):
            yield {
                "unit_id": unit,
                "site_id": unit % 2,
                "rack_id": self.dice.choice(["rack_02", "rack_02 "]),
                "installed_at": timestamp_at(days=self.dice.choice([-900, -400, -100])),
                "rated_capacity_ah": [0.0, -1.0, math.nan][unit] if unit < 3 else 200.0,
            }

    def module_log(self):
        for unit in (*range(14), 99):
            fade_rate = self.dice.choice([0, 0.05, 0.2, 0.3, 0.4])
            for day in [*self.log_days(self.dice.choice([0.2, 0.5])), None]:
                yield {
                    "site_id": unit % 2,
                    "ts": day and timestamp_at(days=day),
                    "unit_id": unit,
                    "capacity_ah": self.spoilt(
                        200 - fade_rate * (200 + (day or 0)), 0.0, -1.0, 900.0
                    ),
                    "resistance_ohm": self.spoilt(0.01),
                    "discharged_ah": self.spoilt(
                        self.dice.uniform(0, 300), rate=1 if unit == 5 else 0.1
                    ),
                    "mean_temperature_c": self.spoilt(self.dice.uniform(15, 35), 25.0),
                }

    def site_log(self):
        for site in (0, 1, 7):
            for day in [*self.log_days(0.8), None]:
                yield {
                    "site_id": site,
                    "ts": day and timestamp_at(days=day),
                    "charged_mwh": self.spoilt(10.0, 0.0),
                    "discharged_mwh": self.spoilt(self.dice.uniform(8, 9.5), 0.0),
                    "outdoor_temperature_c": self.spoilt(self.dice.uniform(-5, 30)),
                }
