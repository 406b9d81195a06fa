"""Notice templates and key phrases for detecting common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A licence notice template. A text matches only if it contains all ``key_phrases`` verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that are reported wherever they occur, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and opening sentences of public licences.
NOTICES = (
    Notice(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("affero general public license",),
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("boost software license",),
    ),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4.0",)),
    Notice(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution 4.0",),
    ),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution noncommercial",),
    ),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("creative commons attribution sharealike",),
    ),
    Notice("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("cc0 1.0",)),
    Notice(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("eclipse public license",),
    ),
    Notice(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("gnu general public", "version 2"),
    ),
    Notice(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("gnu general public", "version 2"),
    ),
    Notice(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("gnu general public", "version 3"),
    ),
    Notice(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("gnu general public", "version 3"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Notice(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("hereby granted", "free of charge", "associated documentation"),
    ),
    Notice(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Notice("reserved", "All rights reserved", ("all rights reserved",)),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
