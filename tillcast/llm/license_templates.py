"""Default license name and notice templates for the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license template that matches windows containing at least ``min_percent`` of the distinct words in ``text``.

    If ``verbatim`` is set, the words must also appear consecutively and in order.
    """

    label: str
    text: str
    min_percent: int = 80
    verbatim: bool = False


# Standard names of common licenses.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License", 100, verbatim=True),
    Template("apache", "Apache License", 100, verbatim=True),
    Template("cc-by", "CC BY", 100, verbatim=True),
    Template("mit", "MIT License", 100, verbatim=True),
)

# Distinctive sentences from published license notices.
NOTICE_TEMPLATES = (
    Template("agpl", "GNU Affero General Public License", 100),
    Template("lgpl", "GNU Lesser General Public License", 100),
    Template("gpl-3.0", "GNU General Public License version 3", 100),
    Template(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", 100),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        90,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        90,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        90,
    ),
    Template("cc0", "CC0 1.0 Universal", 100),
    Template("cc-by-nc", "CC BY-NC", 100),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 100),
    Template("cc-by-sa", "CC BY-SA", 100),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 100),
    Template("all-rights-reserved", "All rights reserved", 100),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
