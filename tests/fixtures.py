"""Small hand-made inputs with known answers (all names and places are made up)."""

import datetime as dt

TAB = "\t"

# Ten users, 13 friendships, 6 triangles. User 6 has no friends, user 8 no
# profile, user 5 an unreadable birth date; id 10 separates numeric from
# text order.
GOLDEN_ADJACENCY = [
    "0\t1,2,3,10",
    "1\t0,2,3",
    "2\t0,1,3,10",
    "3\t0,1,2,4",
    "4\t3,5,7",
    "5\t4,7",
    "6\t",
    "7\t4,5,8",
    "8\t7",
    "10\t0,2",
]

GOLDEN_PROFILES = [
    "0,Ada,x,1 Oak St,Austin,TX,x,x,x,1/1/1990",
    "1,Bo,x,2 Elm St,Boise,ID,x,x,x,06/15/1980",
    "2,Cy,x,3 Ash St,Cary,NC,x,x,x,2/29/2000",
    "3,Di,x,4 Fir St,Dover,DE,x,x,x,12/31/1970",
    "4,Eli,x,5 Yew St,Erie,PA,x,x,x,7/4/1995",
    "5,Fen,x,6 Bay St,Fargo,ND,x,x,x,unknown",
    "6,Gil,x,7 Box St,Gary,IN,x,x,x,3/3/1985",
    "7,Hal,x,8 Fig St,Hilo,HI,x,x,x,10/10/1960",
    "10,Ivy,x,9 Gum St,Irving,TX,x,x,x,5/5/2005",
]

LOADED = dt.datetime(2023, 1, 1, 0, 0, 0)


def adjacency_df(spark, lines, file_name="adj.txt"):
    rows = [(i + 1, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def profile_df(spark, lines, file_name="users.txt", loaded_at=LOADED, start_id=1):
    rows = [(start_id + i, file_name, i + 1, loaded_at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no bigint, loaded_at timestamp, line string"
    )


def feed_df(spark, pairs, t=dt.datetime(2023, 1, 1)):
    rows = [(s, d, t, t) for s, d in pairs]
    return spark.createDataFrame(rows, "src bigint, dst bigint, recorded_at timestamp, loaded_at timestamp")
