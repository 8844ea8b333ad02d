"""The monthly refresh end to end on a small landing tree, including stops
at every publishing step followed by a rerun."""

import os
import zipfile

import pytest
from snapforge.sources import storage

# Registry lines invented for the test: (key parts, trade name, status, city code).
MONTHS = {
    "2026-01": [("11111111", "0001", "10", "1", "loja a", "02", "0007"),
                ("11111111", "0002", "20", "2", "loja b", "02", "0007"),
                ("22222222", "0001", "30", "1", None, "08", "0009"),
                (None, "0001", "40", "1", "sem numero", "02", "0007")],
    "2026-02": [("11111111", "0001", "10", "1", "loja a ltda", "02", "0007"),
                ("11111111", "0002", "20", "2", None, "08", "0007"),
                ("33333333", "0001", "50", "1", "nova", "02", "0009"),
                (None, "0001", "40", "1", "sem numero", "02", "0007")],
}
CITIES = {"2026-01": [("0007", "sao paulo"), ("0009", "campinas")],
          "2026-02": [("0007", "SAO PAULO"), ("0009", "CAMPINAS"), ("0010", "santos")]}


def quoted(values):
    return ";".join('"' + ("" if v is None else v) + '"' for v in values)


def est_line(key0, key1, key2, flag, name, status, city):
    fields = [None] * 30
    fields[0:6] = [key0, key1, key2, flag, name, status]
    fields[20] = city
    return quoted(fields)


def build_tree(root):
    for month, rows in MONTHS.items():
        os.makedirs(f"{root}/{month}", exist_ok=True)
        with zipfile.ZipFile(f"{root}/{month}/Estabelecimentos0.zip", "w") as zf:
            zf.writestr("E.CSV", "".join(est_line(*r) + "\r\n" for r in rows).encode("iso-8859-1"))
        with zipfile.ZipFile(f"{root}/{month}/Municipios.zip", "w") as zf:
            zf.writestr("M.CSV", "".join(quoted(r) + "\r\n" for r in CITIES[month]).encode("iso-8859-1"))


class Stop(Exception):
    pass


def one_archive(root, month, name, text, at):
    """Write an archive at a given time; the lines are made up for the test."""
    os.makedirs(f"{root}/{month}", exist_ok=True)
    path = f"{root}/{month}/{name}"
    if text is None:
        with open(path, "wb") as fh:
            fh.write(b"not an archive")
    else:
        with zipfile.ZipFile(path, "w") as zf:
            zf.writestr("E.CSV", text.encode("iso-8859-1"))
    os.utime(path, (at, at))


def test_reading_during_a_swap_moves_nothing(spark, tmp_path, monkeypatch):
    from snapforge.sources import storage
    path, seen = f"{tmp_path}/table", []
    storage.replace_table(spark.range(2), path)
    rename = storage._Fs.rename

    def watched(self, src, dst):
        rename(self, src, dst)
        seen.append(storage.read_optional(spark, path).count())

    monkeypatch.setattr(storage._Fs, "rename", watched)
    storage.replace_table(spark.range(5), path)
    assert seen == [5, 5] and spark.read.parquet(path).count() == 5
