"""One week of raw audit input files as schools submit them, uncleaned and without line numbers.

All schools, people and addresses are synthetic.
"""

from pathlib import Path

from trayline.plans.notices.jobs import AuditFiles

SALES = """\
SaleId,Campus,Site,Region,SaleDate,MealType,TotalMealCount
1,Alder,College Preparatory,SOUTH,4/15/2024,Lunch,370
2,Alder,College Preparatory,SOUTH,4/16/2024 0:00,Lunch,351
3,Alder,College Preparatory,SOUTH,2024-04-18,Lunch,379
4,Birch,College Preparatory,MID,2024-04-18,Lunch,258
5,Birch,College Preparatory,MID,2024-04-16,Lunch,282
6,Birch,College Preparatory,MID,2024-04-19,Lunch,258
7,Cedar,Academy,SOUTH,2024-04-16,Lunch,304
8,"Dogwood, East/West",College Preparatory,WEST,2024-04-15,Breakfast,337
9,Elm,College Preparatory,WEST,2024-04-15,Lunch,299
10,Elm,College Preparatory,WEST,2024-04-15,Breakfast,298
11,Fir,Academy,MID,2024-04-15,Lunch,500
12,FIR,Academy,MID,2024-04-15,Lunch,9000
13,Fir,Academy,MID,pending,Lunch,9000
"""

CONTACTS = """\
\ufeffName,Email,Campus,Region,JobTitle
Al Aide,al@example.org,Alder,SOUTH,Cafeteria Assistant Manager
Ana Ash,ana@example.org,ALDER,SOUTH,Cafeteria Manager
"Ben ""B"" Bay, Jr.",ben@example.org,Birch,MID,Sr. Cafeteria Manager
Bo Second,bo@example.org,Birch College,MID,Cafeteria Manager
Dee Dale,dee@example.org,Dogwood,WEST,Cafeteria Manager
Max Moor,max@example.org,Office,MID,Regional Manager
Sam Shore,sam@example.org,Office,SOUTH,Regional Manager
"""

FEEDS = {
    1: """\
  SCHOOLNAME|ATTDATE|MEMBERSHIP|ABSENCES|ATTENDANCE
Alder College Preparatory|2024-04-15|340|39|301
Alder College Preparatory|2024-04-16|340|18|322
Alder College Preparatory|2024-04-18|340|22|318
Cedar Academy|2024-04-16|353|52|301
""",
    3: """\
ABSENCES|MEMBERSHIP|ATTDATE|SCHOOLNAME
1.25|100|4/15/2024|Elm Middle School
1.25|200|2024-04-15|Elm College Preparatory
""",
    5: """\
SCHOOLNAME|ATTDATE|MEMBERSHIP|ABSENCES|ATTENDANCE
Cedar Academy|2024-04-16|999|0|999
Fir Academy|2024-04-15|615|49|80
Birch College Preparatory|2024-04-16|267|5|262
Birch College Preparatory|2024-04-18|267|18|249
Birch College Preparatory|2024-04-19|267|22|245
Dogwood, East/West College Preparatory|2024-04-15|356|22|334
""",
}


def write_sample_files(data_dir: Path) -> AuditFiles:
    """Write the sample files. Feed 2 gets a path but no file, to simulate a missing delivery."""
    data_dir.mkdir()
    (data_dir / "sales.csv").write_bytes(SALES.encode())
    (data_dir / "contacts.csv").write_bytes(CONTACTS.replace("\n", "\r\n").encode())
    for feed, text in FEEDS.items():
        (data_dir / f"feed{feed}.txt").write_bytes(text.replace("|", "\t").encode())
    feed_paths = {feed: str(data_dir / f"feed{feed}.txt") for feed in (1, 2, 3, 5)}
    return AuditFiles(
        str(data_dir / "sales.csv"), str(data_dir / "contacts.csv"), feed_paths
    )
