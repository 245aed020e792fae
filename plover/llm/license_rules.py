"""Signatures of software, content and data licences, over lower-cased words with single spaces between.

A line holds a label, the licence's short tag, and its signatures, each behind its priority:

- 3: a sentence of the licence text, or a notice that names licence and version
- 2: the licence's full name, or its usual short form with a version
- 1: a family name, which a longer or higher finding around it explains better

A signature is a regular expression in which one literal word stands in braces. That word gates the
expression: it is tried only where the word occurs. The part before it has a fixed number of words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

SIGNATURES = """
mit | MIT | 3 {permission} is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files | 3 under the mit {license} | 3 under the terms of the mit {license} | 2 mit {license} | 2 mit {licence} | 2 mit {licensed} | 2 {expat} license | 2 opensource org {licenses} mit
mit-0 | MIT-0 | 3 mit no {attribution} | 2 mit 0 {license} | 2 mit zero {license}
x11 | X11 | 3 the name of the {x} consortium shall not be used in advertising | 2 {x11} license | 2 mit {x11} license
isc | ISC | 3 {permission} to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided | 2 {isc} licen[sc]ed? | 2 internet software {consortium} license
0bsd | 0BSD | 3 {permission} to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the | 2 zero clause {bsd} | 2 {0bsd} license
apache-1.1 | Apache-1.1 | 3 {apache} (software )?license (version|v) ?1 1 | 2 {apache} 1 1
apache-2 | Apache-2.0 | 3 {apache} license version 2 | 3 {apache} (software )?license (version |v )?2 0 | 3 www {apache} org licenses license 2 0 | 2 {apache} (2|v2|2 0) licen[sc]ed? | 2 {apache} licen[sc]ed? (2|v2) | 2 {asl} 2 0
apache | - | 1 {apache} (software )?licen[sc]ed?
bsd-2 | BSD-2-Clause | 3 {bsd} 2 clause | 3 (2|two) clause {bsd} | 2 {simplified} bsd license | 2 {freebsd} license
bsd-3 | BSD-3-Clause | 3 may be used to {endorse} or promote products derived from this software without specific prior written permission | 3 {bsd} 3 clause | 2 new {bsd} license | 2 modified {bsd} license | 2 {revised} bsd license
bsd-4 | BSD-4-Clause | 3 all {advertising} materials mentioning features or use of this software must display | 3 {bsd} 4 clause | 2 original {bsd} license
bsd | - | 2 {redistribution} and use in source and binary forms with or without modification are permitted | 1 {bsd} (style )?licen[sc]ed? | 1 {berkeley} software distribution license
gpl-1 | GPL-1.0 | 3 {gnu} (gpl|general public license) (as published by the free software foundation )?(either )?(version|v) ?1 | 2 {gplv1}
gpl-2 | GPL-2.0 | 3 {gnu} (gpl|general public license) (as published by the free software foundation )?(either )?(version |v)2 | 3 {gnu} (gpl|general public license) v2 | 2 {gplv2} | 2 {gpl} (version |v )?2 | 2 {gpl} v2 | 3 general {public} license version 2 june 1991
gpl-3 | GPL-3.0 | 3 {gnu} (gpl|general public license) (as published by the free software foundation )?(either )?(version |v)3 | 3 {gnu} (gpl|general public license) v3 | 2 {gplv3} | 2 {gpl} (version |v )?3 | 2 {gpl} v3 | 3 general {public} license version 3 29 june 2007
gpl | - | 2 {gnu} general public licen[sc]e | 2 {gnu} gpl | 1 general {public} licen[sc]e | 1 {gpl} licen[sc]ed?
lgpl-2 | LGPL-2.0 | 3 {gnu} library general public license (version |v)2 | 2 {lgplv2} | 2 {lgpl} (version |v )?2
lgpl-2.1 | LGPL-2.1 | 3 {gnu} lesser general public license (as published by the free software foundation )?(either )?(version |v)2 1 | 3 {lgpl} (version |v )?2 1 | 3 {lgpl} v2 1 | 3 {lgplv2} 1
lgpl-3 | LGPL-3.0 | 3 {gnu} lesser general public license (as published by the free software foundation )?(either )?(version |v)3 | 2 {lgplv3} | 2 {lgpl} (version |v )?3 | 2 {lgpl} v3
lgpl | - | 2 {gnu} (lesser|library) general public licen[sc]e | 2 {lesser} general public licen[sc]e | 2 {gnu} lgpl | 1 {lgpl} licen[sc]ed?
agpl-3 | AGPL-3.0 | 3 {gnu} affero general public license (as published by the free software foundation )?(either )?(version |v)3 | 2 {agplv3} | 2 {agpl} (version |v )?3 | 2 {agpl} v3
agpl | - | 2 {gnu} affero general public licen[sc]e | 2 {affero} general public licen[sc]e | 2 {gnu} agpl | 1 {agpl} licen[sc]ed?
gfdl-1.1 | GFDL-1.1 | 3 {gnu} free documentation license version 1 1
gfdl-1.2 | GFDL-1.2 | 3 {gnu} free documentation license version 1 2
gfdl-1.3 | GFDL-1.3 | 3 {gnu} free documentation license version 1 3
gfdl | - | 2 {gnu} free documentation licen[sc]e | 1 free {documentation} licen[sc]e | 1 {gfdl}
mpl-1.1 | MPL-1.1 | 3 {mozilla} public license (version |v )?1 1 | 2 {mpl} (version |v )?1 1
mpl-2 | MPL-2.0 | 3 {mozilla} public license (version |v )?2 | 3 this source code form is subject to the terms of the {mozilla} public license v 2 0 | 2 {mpl} (version |v )?2 | 2 {mozilla} org mpl 2 0
mpl | - | 1 {mozilla} public licen[sc]e | 1 {mpl} licen[sc]ed?
epl-1 | EPL-1.0 | 3 {eclipse} public license (version |v )?1 0 | 2 {epl} (version |v )?1 0
epl-2 | EPL-2.0 | 3 {eclipse} public license (version |v )?2 0 | 2 {epl} (version |v )?2 0
epl | - | 1 {eclipse} public licen[sc]e
edl-1 | - | 2 {eclipse} distribution license
cpl-1 | CPL-1.0 | 3 {common} public license (version |v )?1 0 | 1 {common} public license
cddl-1 | CDDL-1.0 | 3 {common} development and distribution license (cddl )?(version |v )?1 0 | 2 {cddl} (version |v )?1 0
cddl-1.1 | CDDL-1.1 | 3 {common} development and distribution license (cddl )?(version |v )?1 1 | 2 {cddl} (version |v )?1 1
cddl | - | 2 {common} development and distribution license | 1 {cddl} licen[sc]ed?
artistic-1 | Artistic-1.0 | 3 {artistic} license (version |v )?1 0
artistic-2 | Artistic-2.0 | 3 {artistic} license (version |v )?2 0
artistic | - | 1 the {artistic} license
zlib | Zlib | 3 this software is provided as is without any express or implied warranty in no event will the {authors} be held liable | 2 {zlib} (libpng )?licen[sc]ed?
libpng | Libpng | 2 {libpng} license
boost-1 | BSL-1.0 | 3 {boost} software license (version |v )?1 0 | 2 {boost} software license | 2 {boost} org license 1 0 txt
busl-1.1 | BUSL-1.1 | 3 {business} source license (version |v )?1 1 | 2 {business} source license
sspl-1 | SSPL-1.0 | 3 server side {public} license (version |v )?1 | 2 server side {public} license | 1 {sspl}
elastic-2 | Elastic-2.0 | 3 {elastic} license (version |v )?2 0 | 2 {elastic} license
psf-2 | PSF-2.0 | 3 {python} software foundation license (version |v )?2 | 2 {python} software foundation license | 2 {psf} license
ruby | Ruby | 2 {ruby} license | 2 same terms as {ruby}
perl | - | 2 same terms as {perl} itself | 2 {perl} license
php-3 | PHP-3.01 | 3 {php} license (version |v )?3 0?1 | 2 {php} license
openssl | OpenSSL | 3 this product includes software developed by the {openssl} project | 2 {openssl} license
unlicense | Unlicense | 3 this is free and {unencumbered} software released into the public domain | 2 the {unlicense} | 2 {unlicense} org
wtfpl | WTFPL | 2 do what the fuck you want to {public} license | 2 {wtfpl}
public-domain | - | 2 (released|dedicated|placed) (in|into|to) the public {domain} | 2 in the public {domain} | 1 public {domain}
ofl-1.1 | OFL-1.1 | 3 {sil} open font license (version |v )?1 1 | 2 {sil} open font license | 2 scripts {sil} org ofl | 1 open {font} license
eupl-1.1 | EUPL-1.1 | 3 {european} union public licen[sc]e (version |v )?1 1 | 2 {eupl} (version |v )?1 1
eupl-1.2 | EUPL-1.2 | 3 {european} union public licen[sc]e (version |v )?1 2 | 2 {eupl} (version |v )?1 2
eupl | - | 1 {european} union public licen[sc]e | 1 {eupl}
cecill-2 | CECILL-2.1 | 2 {cecill} (license )?(version |v )?2 | 1 {cecill}
ms-pl | MS-PL | 2 {microsoft} public license | 2 {ms} pl license
ms-rl | MS-RL | 2 {microsoft} reciprocal license | 2 {ms} rl license
json | JSON | 3 the software shall be used for good not {evil} | 2 {json} license
ncsa | NCSA | 2 university of {illinois} ncsa open source license | 2 {ncsa} open source license
postgresql | PostgreSQL | 2 {postgresql} licen[sc]e
w3c | W3C | 2 {w3c} software (notice and|and document) license | 2 {w3c} document license
unicode | Unicode-DFS-2016 | 2 {unicode} license | 2 {unicode} inc license agreement
odbl-1 | ODbL-1.0 | 3 open database {license} (odbl )?(version |v )?1 0 | 2 open {database} license | 1 {odbl}
odc-by-1 | ODC-By-1.0 | 3 open data commons {attribution} license | 2 {odc} by
pddl-1 | PDDL-1.0 | 3 open data commons {public} domain dedication and license | 1 {pddl}
ogl-uk-3 | OGL-UK-3.0 | 3 open {government} licen[sc]e (version |v )?3 0 | 3 open {government} licen[sc]e v3 0 | 2 open {government} licen[sc]e
openrail | - | 2 {openrail} m | 2 {openrail} license | 1 {responsible} ai license
llama-2 | - | 2 {llama} 2 community license
llama-3 | - | 2 {llama} 3 ([0-9] )?community license
cc0-1 | CC0-1.0 | 3 {cc0} 1 0 universal | 3 {creative} commons zero | 2 {cc0} | 2 {creativecommons} org publicdomain zero
cc-by-nc | - | 3 {cc} by nc | 3 {creative} commons attribution non ?commercial | 3 {creativecommons} org licenses by nc
cc-by-nc-sa | - | 3 {cc} by nc sa | 3 {creative} commons attribution non ?commercial share ?a ?like | 3 {creativecommons} org licenses by nc sa
cc-by-nc-nd | - | 3 {cc} by nc nd | 3 {creative} commons attribution non ?commercial no ?deriv(ative)?s? | 3 {creativecommons} org licenses by nc nd
cc-by-sa | - | 3 {cc} by sa | 3 {creative} commons attribution share ?a ?like | 3 {creativecommons} org licenses by sa
cc-by-nd | - | 3 {cc} by nd | 3 {creative} commons attribution no ?deriv(ative)?s? | 3 {creativecommons} org licenses by nd
cc-by | - | 2 {cc} by | 2 {creative} commons attribution | 2 {creativecommons} org licenses by
creative-commons | - | 1 {creative} commons licen[sc]ed? | 1 {creative} commons
proprietary | - | 3 {proprietary} and confidential | 2 {unauthorized} (copying|use|reproduction|distribution) .{0,60}?is (strictly )?prohibited | 2 may not be {reproduced} .{0,60}?without (the )?(prior |express )?(written )?(permission|consent) | 1 all rights {reserved}
non-commercial | - | 2 for non {commercial} use only | 2 for {noncommercial} use only | 2 not for {commercial} use | 1 for personal {use} only
research-only | - | 2 for {research} purposes only | 2 for academic {research} (use )?only
shareware | - | 1 this {shareware} | 1 {shareware} license
freeware | - | 1 {freeware} license | 1 this {freeware}
"""

#: Phrases whose every place is reported, whatever stands around them.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Words that a finding can span at most; longer ones are cut off by this window.
LONGEST = 40


class Rule(NamedTuple):
    """``pattern`` begins ``lead`` words before the gate ``word``."""

    label: str
    priority: int
    word: str
    lead: int
    pattern: str


def _rule(label: str, priority: int, signature: str) -> Rule:
    before, word, after = re.fullmatch(r"([^{}]*)\{(\w+)\}(.*)", signature, re.DOTALL).groups()
    return Rule(label, priority, word, before.count(" "), f"^{before}{word}{after}(?![^ ])")


def read_rules(signatures: str = SIGNATURES) -> list[Rule]:
    """All rules in the order of the list, with one more for each licence tag in a source header."""
    rules = []
    for line in signatures.strip().splitlines():
        label, tag, *found = [part.strip() for part in line.split(" | ")]
        if tag != "-":
            words = " ".join(re.findall(r"[a-z0-9]+", tag.lower()))
            rules.append(_rule(label, 3, f"spdx license {{identifier}} {words}( only| or later)?"))
        rules += [_rule(label, int(signature[0]), signature[2:]) for signature in found]
    return rules
