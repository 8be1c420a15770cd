"""Phrases and notice templates used to detect common licenses."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template. Notices in a ``family`` have similar text, so only the best match labels a block."""

    label: str
    family: str
    text: str


# Maps phrases that explicitly name a license to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation"
)

# Short license statements and the opening text of standard license headers.
NOTICES = (
    Notice("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Notice("apache", "apache", "www.apache.org/licenses/LICENSE-2.0"),
    Notice("mit", "mit", "Released under the MIT License"),
    Notice(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Notice(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Notice(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Notice(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Notice("gpl", "gnu", "licensed under the GNU General Public License"),
    Notice("gpl", "gnu", _GNU_GRANT.format("General")),
    Notice("lgpl", "gnu", "licensed under the GNU Lesser General Public License"),
    Notice("lgpl", "gnu", _GNU_GRANT.format("Lesser General")),
    Notice("agpl", "gnu", "licensed under the GNU Affero General Public License"),
    Notice("agpl", "gnu", _GNU_GRANT.format("Affero General")),
    Notice("cc-by", "cc", "CC BY 4.0"),
    Notice("cc-by", "cc", "Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-sa", "cc", "CC BY-SA"),
    Notice("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike"),
    Notice("cc-by-nc", "cc", "CC BY-NC"),
    Notice("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nd", "cc", "CC BY-ND"),
    Notice("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives"),
    Notice("public-domain", "public-domain", "CC0 1.0 Universal"),
    Notice(
        "public-domain",
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("all-rights-reserved", "all-rights-reserved", "All rights reserved"),
)
