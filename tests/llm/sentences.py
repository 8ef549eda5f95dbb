"""Hand-written evaluation sentences, independent of the tagger's training patterns. All people and values are fictional.

They include cases the tagger is not expected to handle: unusual names with no context cue, and brands that look like names.
"""

import re

SENTENCES = """
[name Laura Whitcombe] joined the firm last spring and now runs the Leeds office.
The complaint was filed by [name Kevin O'Rourke] on behalf of the tenants.
Please forward the invoice to [name Priya Raghavan] before Friday.
According to [name Thomas Lindqvist], the bridge will reopen in June.
We thank [name Elena Marchetti] and [name Omar Haddad] for their comments.
Best regards, [name Susan Aldridge]
Patient: [name George Pellow], DOB: [birth_date 04/17/1962]
Dr. [name Okonkwo] will see you at half past nine.
I spoke with Mrs. [name Tamsin Greaves] about the lease.
Hello, my name is [name Zubin Daruwalla] and I have a question about my bill.
Dear [name Ingrid], thanks for the lovely card.
The new coach, [name Carlos de Andrade], declined to comment.
[name Michael T. Brandon] was appointed treasurer.
Ask [name Anna Kowalczyk-Reed] if the room is free.
[name Thandiwe Mokoena] won the regional final by two points.
The photo shows [name Eamon Fitzgibbon] at the finish line.
Frau [name Brückner] hat den Vertrag gestern unterschrieben.
La reunión con [name Javier Quintanilla] será el lunes.
Ship the parcel to [address 48 Larkspur Lane], Dunmore.
They moved into [address 7302 North Alder Road] in the autumn.
The tenant at [address 9a Quarry Terrace] reported a leak.
Billing address: [address 560 Hollis Ave], Springfield
Il habite au [address 37 rue Carnot] depuis dix ans.
Send returns to [address PO Box 4417], Tacoma.
Die Praxis liegt in der [address Lindenstraße 12].
The applicant was born on [birth_date 23 August 1979] in Cork.
Date of birth: [birth_date 1991-11-30]
My birthday is [birth_date July 4, 1988].
You can reach the owner on [telephone 555-014-2291] after six.
Mobile: [telephone 077 0090 0418]
Their social security number is [id_number 000-12-3456].
Transfer the deposit to [id_number DE00123456780000001234] by Monday.
export API_KEY=[secret k7Qw2ZpL9xVb4NcR8tYs1MdF]
Authorization: Bearer [secret 9b1de04c77a35f6e2d8c0b4a1f9e3d5c7a6b8e20]
The password is [secret Tulip4ever] until you change it.
Dear Valued Member, your subscription renews next month.
Dear Hiring Manager, I am writing to apply for the position.
By 2008 Fleet Street had lost its last newspaper.
The United Nations met in New York on September 21, 2015.
San Diego County reported record rainfall.
The Martin Luther University is in Halle.
The store sells Laura Ashby curtains and other brands.
sha256: 7d1a54127b222502f5b79b5fb0803061152a44f92b37e23c6527baf665d4da9a
The checksum is 5d41402abc4b2a76b9719d911017c592 for this release.
The event was logged at 1698243015884213 microseconds.
Order 20240311093015 was dispatched on 12 March 2024.
Revenue rose 14 percent to 3,400,000 in the third quarter.
Turn left on Market Street and walk 200 metres.
Machine Learning Systems is taught in Room 214.
The key is under the mat, and the token costs two euros.
Version 10.4 of Visual Studio Code adds Remote Tunnels.
"""


def parse_labelled_sentences():
    """Return the sentences without markup and a set of (sentence index, entity type, start, end) spans."""
    texts, spans = [], set()
    for i, line in enumerate(SENTENCES.strip().splitlines()):
        while match := re.search(r"\[(\w+) (.*?)\]", line):
            spans.add((i, match[1], match.start(), match.start() + len(match[2])))
            line = line[: match.start()] + match[2] + line[match.end() :]
        texts.append(line)
    return texts, spans
