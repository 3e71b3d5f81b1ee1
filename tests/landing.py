"""Writes small CSV recordings into a folder for source and streaming tests."""

from __future__ import annotations

import os

STANDARD = ",timestamp,accel_x,accel_y,accel_z,gyro_roll,gyro_pitch,gyro_yaw,label"


def write_recording(folder: str, rel_path: str, rows: list[tuple], header: str = STANDARD, mtime: float | None = None) -> str:
    """``rows`` are (index, timestamp, ax, ay, az, roll, pitch, yaw, label), written in ``header``'s order."""
    names = header.split(",")
    names = [n.strip().strip('"').strip().lstrip("\ufeff").strip('"') for n in names]
    order = {"": 0, "Unnamed: 0": 0, "timestamp": 1, "accel_x": 2, "accel_y": 3, "accel_z": 4,
             "gyro_roll": 5, "gyro_pitch": 6, "gyro_yaw": 7, "label": 8}
    path = os.path.join(folder, rel_path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join("" if r[order[n]] is None else (repr(r[order[n]]) if isinstance(r[order[n]], float) else str(r[order[n]])) for n in names) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
