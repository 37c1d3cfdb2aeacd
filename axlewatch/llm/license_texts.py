"""Default license names and notice templates for the license scan."""

# Maps each license name to its label.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, text) pairs. The text is a sentence of the standard notice or a common one-line statement.
LICENSE_NOTICES = (
    ("agpl", "This work is licensed under the GNU Affero General Public License."),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial License.",
    ),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    (
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike License.",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication."),
    ("gpl", "This work is licensed under the GNU General Public License."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License."),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
