"""Hand-written sentences held out from tagger training. All names, addresses, numbers and keys are synthetic.

PII spans are annotated as ``«kind|value»``.
"""

import re

from hoodreach.llm.pii_patterns import Span
from hoodreach.llm.tagger import Example

PII_TEXTS = """
You can reach me on «email|ann.lee at example dot com» most days.
Questions go to «email|ann.lee @ example.org» or to the front desk.
Send the form to «email|billing[at]northwind[dot]net» before Friday.
Schreiben Sie an «email|k.vogel (at) beispiel.de» oder rufen Sie an.
mail: «email|tom_r42 AT mailhost DOT org»
Her address is «email|priya dot nair at example dot edu», I think.
If nobody answers, call «phone|5550104477» after six.
Our office line is «phone|555-010-9921», weekdays only.
Tel. «phone|030 5550 1188» (Zentrale)
Appelez le «phone|01 55 50 12 34» pour réserver.
Llame al «phone|655 50 11 22» por la tarde.
Toll free: «phone|1-800-555-0199».
The probe came from «ip|2001:db8::1» last night.
Bind the service to «ip|2001:0db8:85a3:0000:0000:8a2e:0370:7334» and restart.
Block «ip|203[.]0[.]113[.]9» at the firewall.
The link-local address «ip|fe80::1ff:fe23:4567» did not answer.
We charged the card «card|4111 **** **** 1111» twice by mistake.
Karte «card|5500.0000.0000.0004» ist abgelaufen.
api_key = "«secret|0f3c9a7d51e24b68a0c4d97e13b5f286»"
export SERVICE_TOKEN=«secret|Zq8mT2vXr5LwK9bN4cYh7JdP»
Authorization: Bearer «secret|bWFkZS11cC1mb3ItdGhlLXRlc3QtMTIzNDU2»
The password is «secret|Tulip2031!» until you change it.
db_password: «secret|k7#Vq2!mZp»
{"client_secret": "«secret|3b1f6c2e-9d44-4a7b-8e05-71c2aa90d3f8»"}
I pasted «secret|demo_Xk29fLq7RtB4nVw8ZsY3mC6d» into the chat by accident.
Please ask Dr. «name|Okafor» about the results.
Mrs «name|Eleanor Whitcombe» will chair the meeting.
My name is «name|Tariq Hussain» and I live nearby.
Dear «name|Ingrid», thank you for your letter.
The report was written by «name|Sarah Lindqvist» last spring.
Sehr geehrte Frau «name|Brandstetter», vielen Dank.
Bonjour, je m'appelle «name|Aurélie Fontaine» et je cherche un logement.
La carta es para la Sra. «name|Quintero Ruiz» y su hijo.
Patient: «name|Marcus T. Bell», admitted on Monday.
We met «name|Peter van Dalen» at the station.
They moved to «address|48 Larkspur Lane» in the autumn.
Deliver it to «address|1207 West Harbor Avenue, Suite 30» by noon.
The clinic at «address|9 Millbrook Rd» is closed today.
Wir wohnen in der «address|Lindenstraße 14» im zweiten Stock.
Das Büro liegt am «address|Birkenweg 3a» hinter der Schule.
Elle habite au «address|27 rue des Tilleuls» depuis un an.
Rendez-vous au «address|5, avenue Marceau» demain.
Vivo en la «address|Calle del Olmo 22» con mi hermana.
La tienda está en «address|Avenida Castilla, 108» junto al parque.
"""

# Written after the training templates were finalized, so this is the less biased evaluation set.
MORE_PII_TEXTS = """
For reprints contact «email|j.moreau at univ-example dot fr» directly.
-- posted by «email|sunny_day77 (at) webpost (dot) io» on Tuesday
Bewerbungen bitte an «email|jobs [at] musterfirma.de» senden.
Escriba a «email|ventas @ ejemplo.es» para más información.
cc «email|l.nguyen{at}lab.example.org» when you reply
Text or phone «phone|(555) 013-2246» to book a table.
Fax: «phone|555.017.8830»
Mobil: «phone|0171/5550142», am besten abends.
My cell is «phone|5550198764» if you get lost.
Ring the surgery on «phone|020 7946 0018» between nine and five.
Traffic from «ip|198[.]51[.]100[.]23» was dropped.
The resolver at «ip|2001:db8:ac10:fe01::53» timed out.
Last login from «ip|192.0.2[.]144» on the console.
Visa «card|4012-****-****-1881» expires in May.
Refund issued to «card|**** **** **** 4242» today.
auth_token: «secret|c41d8be07a9f3362d5e0b7a14f68c2d9e3a05b77»
SECRET_KEY='«secret|p4Xn8Vb2QzLw6RkT1yHs9DfG3mJc»'
curl -H "X-Api-Key: «secret|7GQ2MX9KD4TB8WNC5RZP1H»" localhost
Her password: «secret|Maple&Oak88» was on a sticky note.
The access key is «secret|dGhpcy1pcy1ub3QtYS1yZWFsLWtleQ==» for staging.
pwd=«secret|hunter42x»
The keynote is by Prof. «name|Adaeze Nwosu» of the law school.
Ms «name|Kowalczyk» could not be reached for comment.
Yours sincerely, «name|Gareth Pemberton»
According to «name|Michael Ferreira», nothing was stolen.
Bitte wenden Sie sich an Herrn «name|Obermaier» im Vertrieb.
Le dossier de Mme «name|Lefebvre» est complet.
Hola, me llamo «name|Ximena Arriaga» y soy enfermera.
Name: «name|Yuki Tanabe»
A photo of «name|Laura Chen-Wallace» hangs in the hall.
Our new shop is at «address|310 Cedar Hill Road» opposite the bank.
Address: «address|77 Quayside Terrace»
He was last seen near «address|1542 Alder Blvd, Apt 12» on Sunday.
Die Praxis ist in der «address|Goetheallee 7» zu finden.
Treffpunkt ist der «address|Marktplatz 1» um acht Uhr.
Le cabinet se trouve au «address|114 boulevard Voltaire» à gauche.
Nos mudamos a la «address|Plaza Mayor 9» el año pasado.
"""

NON_PII_TEXTS = """
The fix landed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 last week.
We flew from New York to San Francisco on 12 March 2021.
Meet me at noon at the old mill, and bring a dot matrix printer.
Order 1029384756 shipped on 2024-03-04 and weighs 12.5 kg.
The General Public License, version 3, applies to this work.
Use std::vector or a::b when the size is unknown.
Chapter 12 Modern History begins on page 348.
The key finding is that prices rose by 4.2% in 2019.
See the guide at example.com for details.
The Donaudampfschifffahrtsgesellschaft was founded in 1829.
The train leaves at 10:45:30 from platform 9.
About 300 People attended the United Nations summit.
"""


def examples(annotated_text):
    for line in annotated_text.strip().splitlines():
        text, spans = "", []
        for prefix, kind, value in re.findall(r"([^«]*)(?:«(\w+)\|([^»]*)»)?", line):
            text += prefix + value
            spans += [Span(kind, len(text) - len(value), len(text))] * bool(kind)
        yield Example(text, spans)
