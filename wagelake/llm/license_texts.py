"""Wording of licences and of the notices that refer to them, by SPDX identifier.

Each entry is the identifier, the text, and the phrases that tell this licence
from its relatives: a match has to hold all of them. Whole texts lie in the
folder ``licenses``. The text of a GNU licence does not say whether later
versions are allowed too, so it goes by the identifier ending in ``-only``.
"""

from importlib.resources import files

#: Phrases that a whole text needs where a relative reads almost the same.
TELLING = {
    "BSD-3-Clause": ("endorse or promote",),
    "BSD-4-Clause": ("advertising materials",),
    "CC-BY-4.0": ("Attribution 4.0",),
    "ISC": ("appear in all copies",),
    "MIT": ("shall be included in",),
}

#: Section 13, in which the Affero licence differs from the General Public License.
NETWORK_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network
(if your version supports such interaction) an opportunity to receive the Corresponding Source of
your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. This Corresponding
Source shall include the Corresponding Source for any work covered by version 3 of the GNU General
Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any
covered work with a work licensed under version 3 of the GNU General Public License into a single
combined work, and to convey the resulting work. The terms of this License will continue to apply
to the part which is the covered work, but the work with which it is combined will remain governed
by version 3 of the GNU General Public License.
"""

#: Identifier, name, version and the words of the name that tell it from the others.
GNU = (
    ("GPL-1.0", "GNU General Public License", "1", "GNU General"),
    ("GPL-2.0", "GNU General Public License", "2", "GNU General"),
    ("GPL-3.0", "GNU General Public License", "3", "GNU General"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "Library General"),
    ("LGPL-2.0", "GNU Lesser General Public License", "2", "Lesser General"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "Lesser General"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "Lesser General"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "Affero General"),
)

CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def whole_texts():
    """The texts in ``licenses``, and those that differ from one of them in few sentences."""
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8")
             for file in files(__package__).joinpath("licenses").iterdir()
             if file.name.endswith(".txt")}
    for name in sorted(texts):
        yield name, texts[name], *TELLING.get(name, ())
    gpl = texts["GPL-3.0-only"]
    before, after = gpl.index("13. Use with"), gpl.index("14. Revised Versions")
    affero = [part.replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL") for part in (gpl[:before], gpl[after:])]
    yield "AGPL-3.0-only", NETWORK_USE.join(affero), "Remote Network Interaction"
    for short, title in CREATIVE_COMMONS[1:]:
        yield (f"CC-{short}-4.0", texts["CC-BY-4.0"].replace("Attribution 4.0", f"{title} 4.0"),
               f"{title} 4.0")


def gnu_notices():
    """Notices of the GNU licences, for one version only and for later ones too."""
    published = "as published by the Free Software Foundation"
    for spdx, name, version, telling in GNU:
        tells = telling, f"version {version}"
        for work in ("program", "library") if spdx.startswith("LGPL") else ("program",):
            grant = (f"This {work} is free software: you can redistribute it and/or modify it "
                     f"under the terms of the {name}")
            rest = (f" This {work} is distributed in the hope that it will be useful, but WITHOUT "
                    "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS "
                    f"FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have "
                    f"received a copy of the {name} along with this {work}")
            for end in ("", f"{rest}. If not, see <https://www.gnu.org/licenses/>.",
                        f"{rest}; if not, write to the Free Software Foundation, Inc., 51 Franklin "
                        "Street, Fifth Floor, Boston, MA 02110-1301 USA."):
                yield (f"{spdx}-or-later", f"{grant} {published}, either version {version} of the "
                       f"License, or (at your option) any later version.{end}", *tells, "later")
                yield (f"{spdx}-only", f"{grant} {published}, version {version} of the License."
                       f"{end}", *tells)
                yield f"{spdx}-only", f"{grant} version {version} {published}.{end}", *tells
        for start in ("This work is licensed", "Licensed"):
            short = f"{start} under the {name}, version {version}"
            yield f"{spdx}-only", f"{short}.", *tells
            yield f"{spdx}-or-later", f"{short} or later.", *tells, "or later"
            yield f"{spdx}-or-later", f"{short} or any later version.", *tells, "later version"


def short_notices():
    """Notices that name a licence in a sentence or two."""
    yield "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache", "2"
    yield ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may '
           "not use this file except in compliance with the License. You may obtain a copy of the "
           "License at http://www.apache.org/licenses/LICENSE-2.0", "Apache", "2")
    yield ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may '
           "not use this file except in compliance with the License. You may obtain a copy of the "
           "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
           "law or agreed to in writing, software distributed under the License is distributed on "
           'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
           "implied. See the License for the specific language governing permissions and "
           "limitations under the License.", "Apache", "2")
    for name, short in (("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"),
                        ("BSD-3-Clause", "BSD 3-Clause")):
        for start in ("Released", "Licensed"):
            yield name, f"{start} under the {short} License.", short
    yield ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
           'this software and associated documentation files (the "Software"), to deal in the '
           "Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
           "and to permit persons to whom the Software is furnished to do so")
    yield ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public "
           "License, v. 2.0.", "Mozilla", "2")
    yield ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public "
           "License, v. 2.0. If a copy of the MPL was not distributed with this file, You can "
           "obtain one at https://mozilla.org/MPL/2.0/.", "Mozilla", "2")
    for short, title in CREATIVE_COMMONS:
        yield f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.", f"{short} 4"
        yield (f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 "
               "International License.", f"{title} 4")


NOTICES = (*short_notices(), *gnu_notices(), *whole_texts())
