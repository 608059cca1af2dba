"""Generate a small synthetic test dataset with deliberate data quality issues.

IDs, dates and load times have low cardinality, so they collide often. The rows are skewed towards one
race, one driver, one team and one circuit, and about 10% of the values are missing or malformed.
"""

import json
import random
from datetime import timedelta

from tests.builders import FEED_URL, parse_utc_timestamp, landed_file, raw_row

INT32_OVERFLOW = 2**32 + 5
CIRCUITS = ["ring"] * 4 + ["park", "parc", "Park ", "loop", "éloop", "", None]
TRACK_TYPES = ["street", "permanent", "hybrid"] * 3 + [
    "Street",
    " street",
    "oval",
    " ",
    None,
]
OTHER_TIMES = [
    "+1:02.534",
    "+1 lap",
    "+12 laps",
    "DNF",
    "1:29:59.999",
    "+1:60.000",
    " +1.0",
]


class _MessyDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.load_days = [
            parse_utc_timestamp("2019-12-31T23:30")
            + timedelta(days=self.pick(range(1500)))
            for _ in range(25)
        ]
        self.load_days += [
            parse_utc_timestamp("2021-12-31T23:30"),
            parse_utc_timestamp("2025-08-01T00:00"),
        ]

    def mostly(self, default, *alternatives):
        return (
            default if self.random.random() < 0.9 else self.pick([None, *alternatives])
        )

    def moment(self):
        jitter = timedelta(
            minutes=self.pick([0, 0, 10, 30, 60, 90, 200]),
            microseconds=self.pick([0, 0, 0, 1]),
        )
        return self.pick(self.load_days) + jitter

    def result(self, position):
        driver_number = self.pick([0, 0, 0, *range(30)])
        driver = {
            "driverId": self.mostly(
                f"d{driver_number}",
                f"D{driver_number}",
                f"d{driver_number} ",
                "",
                "ð",
                "\U0001f3c1",
                "ｄ",
            ),
            "name": self.mostly(
                f"Zoé{driver_number % 4}",
                f"ZOÉ{driver_number % 4}",
                f" Zoe{driver_number % 4}  ",
            ),
            "surname": self.mostly("Vale", "Väle"),
            "birthday": self.mostly(
                f"199{driver_number % 3}-07-03",
                f"03/07/199{driver_number % 3}",
                "31/02/1990",
                "1990-7-3",
                "x",
            ),
            "number": self.mostly(driver_number, INT32_OVERFLOW),
        }
        team = {
            "teamId": self.mostly(f"t{max(driver_number // 3 - 2, 0)}", "T1", "t2", ""),
            "teamName": self.mostly("Works", 'The "Works"\nteam'),
            "firstAppareance": self.mostly(1990, INT32_OVERFLOW),
            "constructorsChampionships": self.mostly(1, -INT32_OVERFLOW),
        }
        default_time = "1:30:00.500" if position == 1 else f"+{position}.250"
        return {
            "driver": self.mostly(driver, driver, driver),
            "team": self.mostly(team, team, team),
            "position": self.mostly(
                str(position),
                "NC",
                "",
                " 3",
                "03",
                "+2",
                "3.0",
                "1",
                "0",
                "-1",
                "1\n",
                "2147483647",
            ),
            "grid": self.mostly(
                str(self.pick(range(1, 9))), "pit lane", "0", "-2", "99999999999"
            ),
            "points": self.mostly(max(6 - position, 0), -9, -20, INT32_OVERFLOW),
            "fastLap": self.mostly(
                f"1:{self.pick(range(20, 40))}.000",
                "0:00.000",
                "1:60.000",
                "10:01.500",
                "1:2.3",
            ),
            "time": self.mostly(default_time, *OTHER_TIMES),
            "retired": self.pick(
                [None] * 6 + ["Engine", " engine ", "GEARBOX", "Éclaté", " ", ""]
            ),
        }

    def document(self):
        race_number = self.pick([0] * 15 + list(range(45)))
        season = 2020 + race_number % 4
        race_date = (
            self.load_days[race_number % 25]
            - timedelta(days=self.pick([0, 0, 0, 0, 0, 30, 31, -1]))
        ).date()
        circuit = {
            "circuitId": self.pick(CIRCUITS),
            "circuitName": self.pick(["Old", "New"]),
            "country": self.mostly("Norland", "norland", "Sudmark"),
            "corners": self.mostly(14, INT32_OVERFLOW),
            "circuitLength": self.mostly("5137m", "5.137 km", "long"),
            "lapRecord": self.mostly("1:29.897", "soon"),
        }
        results = [
            self.mostly(*[self.result(position)] * 3)
            for position in range(1, self.pick(range(2, 11)))
        ]
        race = {
            "raceId": self.mostly(
                f"r{race_number}", f"R{race_number}", f"r{race_number}"
            ),
            "raceName": self.mostly("Grand Prix", 'Prix "de\r\nla" Côte \U0001f3c1 '),
            "date": self.mostly(
                race_date.isoformat(),
                "TBC",
                "2021-02-30",
                "05/05/2021",
                f"{race_date} ",
                "2021-5-5",
            ),
            "round": self.mostly(str(race_number), "12a", " 7 ", "-3", "2147483647"),
            "circuit": self.mostly(
                [circuit], [], [None], [circuit, {"circuitId": "second"}]
            ),
            "results": self.mostly(results, []),
        }
        return {
            "season": self.mostly(season, season + 1, INT32_OVERFLOW),
            "total": self.mostly(len(results), len(results) + 1),
            "url": self.mostly(
                f"{FEED_URL}/{season}/{race_number % 3}/race", f"{FEED_URL}/x/1/race"
            ),
            "races": self.mostly(race, race, race, {}),
        }

    def raw_race(self):
        documents = []
        for _ in range(170):
            documents += [(self.document(), self.moment())] * self.pick([1, 1, 1, 2, 3])
        documents.append(({}, self.moment()))
        payload_ids = self.random.sample(range(10_000), len(documents))
        return [
            raw_row(
                payload_id,
                loaded_at,
                payload,
                self.pick(["2020", "2020", "2021"]),
                self.pick(["0", "0", "1"]),
            )
            for payload_id, (payload, loaded_at) in zip(payload_ids, documents)
        ]

    def landed_files(self):
        files = [landed_file(".keep", "2025-07-01", "")]
        for i in range(70):
            payload = self.document()
            line = json.dumps(payload, ensure_ascii=self.pick([True, False]))
            bodies = [line] * 8 + [
                f"\n \t\r\n{line}\r\n",
                f"{line}\n{json.dumps(self.document())}\n",
                json.dumps(payload, indent=1),
                line[: len(line) // 2],
                line[:-1],
                f"{line} trailing",
                f"{line}{line}",
                f"[{line}]",
                line.replace('"points": 5', '"points": 5.5').replace(
                    '"position": "2"', '"position": 2'
                ),
                line.replace('"number": 0', '"number": "0"').replace(
                    "firstAppareance", "firstAppearance"
                ),
                '{"races": {"raceId": 7, "circuit": {"circuitId": "ring"}, "results": {"position": "1"}}, "Season": 1}',
                '{"races": "none", "status": 404}',
                "<html>\n<p>closed</p>\n</html>",
                "null",
                " \n",
            ]
            default_name = f"{self.pick([2020, 2021])}_{self.pick([1, 11])}_{i}.json"
            name = self.pick(
                [default_name] * 9
                + [
                    f"resent-{i}.json",
                    f"{default_name}.tmp",
                    default_name.upper(),
                    f"a b+%{default_name}",
                ]
            )
            landed_at = self.pick(
                [
                    "2025-08-01",
                    "2025-08-01",
                    "2025-09-01",
                    "2025-10-15",
                    "2025-12-01",
                    "2021-01-01",
                ]
            )
            files.append(landed_file(name, landed_at, bodies[i % len(bodies)]))
        return files

    def circuit_track_type(self):
        circuit_ids = [
            *CIRCUITS,
            "RING",
            "rin",
            "rinng",
            "irng",
            "park ",
            "pard",
            "loóp",
            " ",
            "x",
            "nowhere",
        ]
        return [
            {
                "circuit_Id": self.pick(circuit_ids),
                "track_type": self.pick(TRACK_TYPES),
                "load_date_time": self.moment(),
            }
            for _ in range(120)
        ]

    def track_type_files(self):
        headers = ["circuit_Id,track_type"] * 4 + [
            '"track_type",circuit_Id',
            "circuit_Id,track_type,",
            "id,type",
            "",
        ]
        headers.append("circuit_Id,track_type,track_type")
        row_templates = ["{},{}"] * 4 + [
            '"{}","{}"',
            "{}",
            "{},{},more",
            '{},"{}, wet"',
            " \t",
            "#{},{}",
            " , ",
            ",",
        ]
        files = [landed_file("empty.csv", "2025-07-01", "")]
        for i in range(25):
            lines = [
                self.pick(row_templates).format(
                    self.pick(CIRCUITS) or "", self.pick(TRACK_TYPES) or ""
                )
                for _ in range(self.pick(range(6)))
            ]
            body = self.pick(["\n", "\r\n"]).join(
                [self.pick(headers), *lines, *self.pick([[], [""]])]
            )
            name = f"types_{i}" + self.pick([".csv"] * 8 + [".CSV", ".csv.bak"])
            files.append(
                landed_file(name, self.pick(["2025-08-01", "2025-11-01"]), body)
            )
        return files

    def run_requests(self):
        return [
            {
                "request_id": request_id,
                "requested_at": self.moment(),
                "season_requested": self.mostly(self.pick(["2020", "2021"]), "", " "),
                "round_requested": self.mostly(self.pick(["0", "1"]), "", "one"),
                "job_mode": self.pick(
                    [None, "run", "run", "validate", "validate", "RUN"]
                ),
                "full_refresh": self.pick([None] * 4 + ["dim_teams", "Dim_Teams", ""]),
                "full_refresh_all": self.pick([False, False, None, True]),
            }
            for request_id in range(150)
        ]


def generate_messy_tables(seed):
    """Generate rows for all five input tables, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    table_names = (
        "raw_race",
        "landed_files",
        "circuit_track_type",
        "track_type_files",
        "run_requests",
    )
    return {name: getattr(generator, name)() for name in table_names}
