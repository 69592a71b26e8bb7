"""Default license name and notice templates for the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies the license ``label``. Phrases in double braces must match word for word."""

    name: str
    label: str
    text: str


# Unversioned names of the most common license families.
FAMILY_NAMES = (
    Template("gpl-name", "gpl", "{{GNU General Public License}}"),
    Template("apache-name", "apache", "{{Apache License}}"),
    Template("cc-by-name", "cc-by", "{{CC BY}}"),
    Template("mit-name", "mit", "{{MIT License}}"),
)

# Names of other licenses, versions and variants.
OTHER_NAMES = (
    Template("gpl-2-name", "gpl-2.0", "{{GNU General Public License, version 2}}"),
    Template("gpl-3-name", "gpl-3.0", "{{GNU General Public License, version 3}}"),
    Template("lgpl-name", "lgpl", "{{GNU Lesser General Public License}}"),
    Template("agpl-name", "agpl", "{{GNU Affero General Public License}}"),
    Template("gfdl-name", "gfdl", "{{GNU Free Documentation License}}"),
    Template("apache-2-name", "apache-2.0", "{{Apache License, Version 2.0}}"),
    Template("mpl-name", "mpl", "{{Mozilla Public License}}"),
    Template("epl-name", "epl", "{{Eclipse Public License}}"),
    Template("bsd-name", "bsd", "{{BSD License}}"),
    Template("cc-by-long-name", "cc-by", "{{Creative Commons Attribution}}"),
    Template("cc-by-sa-name", "cc-by-sa", "{{CC BY-SA}}"),
    Template(
        "cc-by-sa-long-name", "cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"
    ),
    Template("cc-by-nc-name", "cc-by-nc", "{{CC BY-NC}}"),
    Template(
        "cc-by-nc-long-name",
        "cc-by-nc",
        "{{Creative Commons Attribution-NonCommercial}}",
    ),
    Template("cc-by-nd-name", "cc-by-nd", "{{CC BY-ND}}"),
    Template("cc0-name", "cc0", "{{CC0 1.0}}"),
    Template("rights-reserved", "all-rights-reserved", "{{All rights reserved}}"),
)

# Opening text of the standard notices, as prescribed by each license.
NOTICES = (
    Template(
        "gpl-notice",
        "gpl",
        "is free software: you can {{redistribute it and/or modify}} it under the terms of the"
        " {{GNU General Public License}} as published by the Free Software Foundation",
    ),
    Template(
        "apache-2-notice",
        "apache-2.0",
        'Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file except in'
        " {{compliance with the License}}. You may obtain a copy of the License at",
    ),
    Template(
        "mit-notice",
        "mit",
        "Permission is hereby granted, {{free of charge}}, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software {{without restriction}}',
    ),
    Template(
        "bsd-notice",
        "bsd",
        "Redistribution and use in {{source and binary forms}}, with or without modification, {{are permitted}}"
        " provided that the following conditions are met",
    ),
    Template(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software {{for any purpose with or without fee}}"
        " is hereby granted, provided that the above {{copyright notice}} and this permission notice appear",
    ),
    Template(
        "mpl-2-notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. If a copy of the"
        " MPL was not distributed with this file",
    ),
    Template(
        "zlib-notice",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, {{including commercial applications}},"
        " and to {{alter it and redistribute it freely}}, subject to the following restrictions",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is {{free and unencumbered}} software released into the {{public domain}}",
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
